"""Main text of web pages, by a graphical model on the document tree.

Every block element is a node that is either part of the main text (or holds
it) or boilerplate.  Its tag, the words in its class, id and role, and how much
of it is links speak for one or the other; parent-child potentials let a menu's
items follow the menu.  Sum-product messages up and down the tree give each
node's exact probability.  The weights are trained by maximum likelihood on
labelled pages, which `labelled_pages` composes from common page parts.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.tables import in_tasks, without

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html iframe li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split())
#: Elements whose content is never shown as text.  A head is not among them: what may stand in it is, or has no text,
#: and anything else ends it, with or without an end tag.
UNSEEN = "script|style|title|template|noscript|textarea|svg|math|object|iframe"
#: Open elements that end where another one begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"td", "th", "tr"}, "option": {"option"}}
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*(?<=/)>"
    rf"|<(?P<unseen>{UNSEEN})\b[^>]*>.*?(?:</(?P=unseen)\s*>|(?=<body)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """The block elements of a page in order, and the runs of text between their borders."""

    def __init__(self, source: str):
        self.tags, self.parents, self.names = ["html"], [0], [()]
        self.runs: list[tuple[int, str]] = []
        self.linked: dict[int, int] = defaultdict(int)
        self.length: dict[int, int] = defaultdict(int)
        self._pieces: list[str] = []
        open_, link, at = [0], False, 0
        for match in _TAG.finditer(source):
            self._text(open_[-1], source[at:match.start()], link)
            at, tag = match.end(), (match["tag"] or "").lower()
            if tag == "a":
                link = not match["end"]
            elif tag == "br":
                self._pieces.append(" ")
            elif tag in BLOCKS:
                self._close(open_[-1])
                if match["end"]:
                    if any(self.tags[i] == tag for i in open_[1:]):
                        while self.tags[open_.pop()] != tag:
                            pass
                    continue
                while len(open_) > 1 and self.tags[open_[-1]] in ENDS.get(tag, set()) | {"p"}:
                    open_.pop()
                if tag not in ("hr", "html", "body"):
                    self.tags.append(tag)
                    self.parents.append(open_[-1])
                    self.names.append(tuple({w.lower() for m in _NAMES.findall(match["rest"]) for w in _WORD.findall("".join(m))}))
                    open_.append(len(self.tags) - 1)
        self._text(open_[-1], source[at:], link)
        self._close(open_[-1])

    def _text(self, node: int, raw: str, link: bool) -> None:
        if raw:
            self._pieces.append(raw)
            self.length[node] += len(raw)
            self.linked[node] += len(raw) * link

    def _close(self, node: int) -> None:
        text = " ".join(html.unescape("".join(self._pieces)).split())
        self._pieces.clear()
        if text:
            self.runs.append((node, text))

    def features(self) -> list[list[str]]:
        """What speaks for or against each node; whether a page has a main element, and who is in it, counts too."""
        marked = [t in ("article", "main") for t in self.tags]
        inside = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            inside[i] = marked[i] or inside[self.parents[i]]
        has_main, out = any(marked), []
        for i, tag in enumerate(self.tags):
            own = ["all", f"<{tag}>", *self.names[i]]
            if has_main and i:
                own.append("inside" if inside[i] else "outside")
                if inside[i] and tag == "header":
                    own.append("inside header")
            if 2 * self.linked[i] > self.length[i]:
                own.append("links")
            elif self.length[i] > 80:
                own.append("long text")
            out.append(own)
        return out


class TreeModel:
    """Weights of the features, and of a child that is main text (or not) under such a parent."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        # What lies in boilerplate is boilerplate; the other potentials are learnt.
        self.edges = [[0.0, -20.0], [0.0, 0.0]]

    def marginals(self, parents: list[int], features: list[list[str]]) -> tuple[list[float], list[list[float]]]:
        """Each node's probability of being main text, and the expected number of edges of each kind."""
        n, edges = len(parents), self.edges
        up = [(0.0, sum(self.weights.get(f, 0.0) for f in own)) for own in features]
        sent: list[tuple[float, float]] = [(0.0, 0.0)] * n
        for i in range(n - 1, 0, -1):
            no, yes = up[i]
            message = [_log_sum(edges[above][0] + no, edges[above][1] + yes) for above in (0, 1)]
            sent[i] = (message[0], message[1])
            a, b = up[parents[i]]
            up[parents[i]] = (a + message[0], b + message[1])
        kinds = [[0.0, 0.0], [0.0, 0.0]]
        chance = [_sigmoid(up[0][1] - up[0][0])] * n
        for i in range(1, n):
            above = chance[parents[i]]
            no, yes = up[i]
            under = [_sigmoid(edges[a][1] + yes - edges[a][0] - no) for a in (0, 1)]
            chance[i] = (1 - above) * under[0] + above * under[1]
            for a, share in ((0, 1 - above), (1, above)):
                kinds[a][0] += share * (1 - under[a])
                kinds[a][1] += share * under[a]
        return chance, kinds

    def fit(self, pages: list[tuple[Page, list[int]]], rounds: int = 60, step: float = 0.5, decay: float = 0.002) -> TreeModel:
        """Gradient ascent on the likelihood of the labels: observed less expected features."""
        data = [(page.parents, page.features(), labels) for page, labels in pages]
        seen: dict[str, int] = defaultdict(int)
        for _, features, _ in data:
            for own in features:
                for f in own:
                    seen[f] += 1
        for _ in range(rounds):
            slope: dict[str, float] = defaultdict(float)
            for parents, features, labels in data:
                chance, kinds = self.marginals(parents, features)
                for own, label, p in zip(features, labels, chance):
                    for f in own:
                        slope[f] += label - p
                for i in range(1, len(parents)):
                    kinds[labels[parents[i]]][labels[i]] -= 1
                for a in (0, 1):
                    for b in (0, 1):
                        self.edges[a][b] -= step * kinds[a][b] / len(data) / 4
            for f, s in slope.items():
                self.weights[f] += step * (s / (seen[f] ** 0.5) - decay * self.weights[f] * seen[f] ** 0.5)
        return self

    def main_text(self, source: str) -> str:
        page = Page(source)
        chance, _ = self.marginals(page.parents, page.features())
        return "\n\n".join(text for node, text in page.runs if chance[node] > 0.5)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


def _sigmoid(x: float) -> float:
    return 1 / (1 + exp(-x)) if x > -700 else 0.0


#: Parts around the main text: tags, and names that their class, id or role carries.
AROUND = {
    "nav": "nav menu navigation navbar breadcrumb breadcrumbs pagination toc",
    "header": "header masthead banner topbar branding logo toolbar",
    "footer": "footer copyright colophon bottom legal",
    "aside": "sidebar aside widget related recommended trending popular tags author bio",
    "div": "ad ads advert advertisement sponsored promo cookie consent notice notification alert popup modal overlay "
           "paywall share social newsletter subscribe signup login search comments comment reply discussion disqus respond",
    "section": "comments responses related newsletter promo reader",
    "form": "search subscribe login contact comment",
    "ul": "menu links share social comments",
    "button": "share close", "select": "language", "dialog": "cookie",
}
#: Names of elements that hold the main text.
HOLDS = "content article post entry story main body text page wrapper container column prose markdown".split()


def labelled_pages(count: int = 300, seed: int = 5) -> list[tuple[Page, list[int]]]:
    """Pages made up for training, with 1 for nodes that are or hold main text and 0 for others.

    Their words carry no meaning; only structure, names and lengths matter.
    """
    pick = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("lorem" for _ in range(pick.randint(least, most)))

    def around() -> str:
        tag = pick.choice(list(AROUND))
        name = f' class="{pick.choice(AROUND[tag].split())}"' if tag == "div" or pick.random() < 0.5 else ""
        items = [pick.choice((f"<li><a>{words(1, 4)}</a></li>", f"<p>{words(3, 40)}</p>", f"<div>{words(2, 25)}</div>", words(2, 20),
                              f"<h3>{words(1, 4)}</h3>", f"<a>{words(1, 5)}</a>")) for _ in range(pick.randint(1, 4))]
        return f"<{tag}{name} id=x0>{''.join(items)}</{tag}>"

    def text() -> str:
        return "".join(pick.choice((f"<p>{words(5, 60)}</p>", f"<p>{words(20, 60)}</p>", f"<h2>{words(1, 6)}</h2>",
                                    f"<ul><li>{words(3, 15)}</li></ul>", f"<blockquote><p>{words(5, 30)}</p></blockquote>",
                                    f"<div>{words(10, 40)}</div>", f"<table><tr><td>{words(1, 5)}</td></tr></table>",
                                    f"<pre>{words(3, 20)}</pre>", f"<figure><figcaption>{words(3, 9)}</figcaption></figure>"))
                       for _ in range(pick.randint(1, 7)))

    pages = []
    for _ in range(count):
        tag = pick.choice(("article", "article", "main", "div", "div", "section"))
        name = f' class="{pick.choice(HOLDS)}"' if tag in ("div", "section") or pick.random() < 0.3 else ""
        title = f"<h1>{words(2, 9)}</h1>"
        title = f"<header>{title}</header>" if tag == "article" and pick.random() < 0.3 else title
        inner = text() + (around() + text() if pick.random() < 0.3 else "") + (around() if pick.random() < 0.3 else "")
        body = "".join(around() for _ in range(pick.randint(0, 4))) + f"<{tag}{name}>{title}{inner}</{tag}>" + "".join(around() for _ in range(pick.randint(0, 3)))
        if pick.random() < 0.4:
            body = f'<div class="{pick.choice(HOLDS)}">{body}</div>'
        page = Page(body)
        labels = [1]
        for i in range(1, len(page.tags)):
            labels.append(int(bool(labels[page.parents[i]]) and "x" not in page.names[i]))
        page.names = [tuple(w for w in own if w != "x") for own in page.names]
        pages.append((page, labels))
    return pages


def extract_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """All pages with `text`, the main text, and `n_chars`, its code points.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line.  A null, empty or wholly
    boilerplate page has an empty text.  Input columns text and n_chars are
    replaced; others stay.
    """
    pages = without(pages, "text", "n_chars")
    model = model or TreeModel().fit(labelled_pages())
    schema = StructType([*pages.schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())])
    names = to_arrow_schema(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(source) if source else "" for source in batch["html"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=names)

    return in_tasks(pages, run, schema)
