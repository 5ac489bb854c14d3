"""Readers (daily vote files, raw vote lines, header CSVs, input tables) and sinks."""
