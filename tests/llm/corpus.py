"""Test data and helpers for the corpus tests. All texts and credentials here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
DIGEST = "0123456789abcdef" * 2

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "ÉTÉ été İstanbul ΣΑΣ \u212a 😀😀 \x00\x1c \u00a0 \u2003  \u3000 x 漢字かな交じり文。\ufeffend",
    "it's  we'll\n\n \n they'd ,a.b,c. <|endoftext|> x\n\n <|endoftext|>y <s> \u2581mark   ",
    "line a\nline b\n \n \nline a\nline a \nline a\n\n",
    "echo " * 40,
    "a" * 3000,
    "CC BY-NC cc by nc CC by cc by nc; under the MIT License, under the mit licenses; Apache License, Version 2.0",
    "😀 under the\nmit--license 😀 éunder the mit license",
    f"😀é TOKEN = '{DIGEST}' {ACCESS_KEY} AKIA123 {DIGEST[:31]} x{DIGEST}0 api_key\":abcd1234 passwd=short",
    f"token:token:abcdefgh Secret=1234567 apikey={ACCESS_KEY}{DIGEST} ſecret=abcdefgh",
]

# All column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key KEY_ slot bits spans fate measures encoding digest node root leader count rank words start end position "
    "rule rules kind length shingle window profile panel shares gram context rejected a.b"
).split()


def load_tables_with_edge_cases(small_dir):
    """Load the smallest sample tables and append edge-case rows."""
    docs, pages, items = (
        pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "pages", "benchmark")
    )
    concatenated_text = "\n".join(row["text"] for row in docs[:120])
    leaked_text = items[0]["text"]
    extra_texts = [
        *EDGE_CASE_TEXTS,
        concatenated_text,
        leaked_text.upper(),
        f"{leaked_text} {leaked_text}",
        "A rare pair here, zebra",
        docs[0]["text"],
    ]
    docs += [
        {"doc_id": -5 + 1000 * i, "text": text} for i, text in enumerate(extra_texts)
    ]
    item_texts = [
        None,
        "",
        "...",
        "Zebra",
        "rare pair",
        "here zebra crossing",
        leaked_text,
        "echo " * 12,
    ]
    items += [
        {"item_id": 99 + i, "text": text} for i, text in enumerate(item_texts)
    ] + items[:1]
    urls = [
        None,
        "",
        "example.com/en/",
        "HTTP://WWW.Example.COM/en/x?y",
        "https://com",
        "x://a.net#/es/",
        "://net/fr/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://a.www.example.com/en/\n://b",
        "http://é.org/" + "😀" * 3000,
    ]
    pages += [
        {"page_id": 1000 + i, "url": url, "html": url} for i, url in enumerate(urls)
    ]
    return {"documents": docs, "pages": pages, "benchmark": items}


def make_documents_df(spark, rows, clashing=False):
    """Build a DataFrame from (ID, text) pairs. `clashing` adds columns named like the operators' internal columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns["lang"] = pa.array(["en"] * len(rows), pa.string())
    return spark.createDataFrame(
        pa.table(
            columns
            | {
                name: [name] * len(rows)
                for name in CONFLICTING_COLUMN_NAMES
                if clashing
            }
        )
    )


def generate_prose(seed, n_words=300):
    """Generate sentences that mix English stop words with random pseudo-words."""
    rng = random.Random(seed)
    stop_words = "the of and to a in is that it for".split()

    def generate_word():
        if rng.random() < 0.35:
            return rng.choices(stop_words, [1 / rank for rank in range(1, 11)])[0]
        return "".join(rng.choices("bcdfghklmnprstvwaeiou", k=rng.randint(6, 9)))

    return " ".join(
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(n_words // 10)
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
