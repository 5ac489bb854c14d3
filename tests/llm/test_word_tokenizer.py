"""Token ids put together from words equal the tokenizer's own ids of whole texts."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.packing import WordTokenizer

TEXTS = [
    "", " \t\n", "One word, then one WORD. And a third,", "Été à Ærø. ÷ × ß ÿ,", "don't e.g. a.,b foo.. ,",
    "北京 \U0001f600 naïve space 3.14", "long" * 50_000, "", "again one word",
    "<|endoftext|> a<|startoftext|>b x<|y e\u0301té <\u0338 (É-à)b_c&&! it's O'LL ×é÷ 'tis",
]


def test_ids_equal_those_of_whole_texts():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    whole = Tokenizer.from_str(definition)
    found = list(WordTokenizer(definition).encode([t.encode() for t in TEXTS]))
    assert len(found) == len(TEXTS)
    for text, ids in zip(TEXTS, found):
        np.testing.assert_array_equal(ids, whole.encode(text, add_special_tokens=False).ids)


def test_words_of_letters_and_punctuation_are_put_together_from_their_runs():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    whole, words = Tokenizer.from_str(definition), WordTokenizer(definition)
    runs, whole_words = [], []

    class Recorder:
        def tokenize(self, run):
            runs.append(run)
            return whole.model.tokenize(run)

        def encode(self, words, **options):
            whole_words.extend(words)
            return whole.encode(words, **options)

    words.model = words.tokenizer = Recorder()
    text = "Sparrow, (sparrow) SPARROW!! sparrow-nest nest... Nest,sparrow $$$nest"
    found, = words.encode([text.encode()])
    np.testing.assert_array_equal(found, whole.encode(text, add_special_tokens=False).ids)
    assert sorted(run for run in runs if run.isalpha()) == ["nest", "sparrow"]
    assert not whole_words


def test_words_that_lost_their_place_are_split_again(monkeypatch):
    monkeypatch.setattr(packing, "PLACES", 4)
    monkeypatch.setattr(packing, "MOST_IDS", 50)
    monkeypatch.setattr(packing, "CHUNK", 40)
    test_ids_equal_those_of_whole_texts()
