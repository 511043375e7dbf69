import re

import pytest

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text):
    return SPACED.findall(text or "")


def alphanumeric(text):
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def numbered(n, start=0):
    """``n`` made-up words that stand nowhere else."""
    return " ".join(f"w{i}" for i in range(start, start + n))


def frame(spark, texts, **more):
    """Documents 0, 1, 2 ... with the given texts and a further column that no operator may read."""
    rows = [(i, t, "clash", *(c[i] for c in more.values())) for i, t in enumerate(texts)]
    kinds = {"lang": "string", "toxic": "int"}
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, n_words string", *(f"{c} {kinds[c]}" for c in more)]))


# Null, empty, without words, short, tied and very long texts, and characters beyond ASCII.
ODD = [None, "", " \n\t ", "one", "Über Straße çà et là   x", numbered(30), numbered(30), "a " * 500, "x" * 5000,
       numbered(12) + " " + numbered(30, 100), numbered(20, 110) + "\n\n" + numbered(3), numbered(3000, 5000), "!!! ??? ..."]


@pytest.fixture(scope="session")
def none(spark):
    """An empty table of documents."""
    return spark.createDataFrame([], "doc_id long, text string")
