"""Token alignment against plain loops, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricewatch.llm import alignment

ODD = [
    None,
    "",
    " ",
    "a",
    "a ",
    "  two  spaces  ",
    "tab\there\n\n  and lines \n x",
    "no-break space 　wide",
    "<s>plain</s> <|endoftext|> text",
    "marker ▁ inside",
    "été À côté ß",
    "漢字 かな 한국어 𝄞 🙂",
    "it's they'll 12,345.67 --- 'quoted'",
    "\x00\x1c control",
    "x" * 5000,
]


def corpus(count=150):
    rng = random.Random(5)
    letters = "abcdefghij eéß'\n\t-0123 漢  "
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(300)]
    return ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_tokens(texts, paths):
    """Ids and byte ends of both sides, whole text by whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    level = Tokenizer.from_file(paths[0])
    level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    spelled = alignment._byte_letters()
    for text in texts:
        want = b" " + (text or "").encode()
        a = level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(spelled[c] for c in level.id_to_token(k)) for k in a]
        bytes_b = []
        for k in b:
            piece = pieces.id_to_piece(k)
            bytes_b.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace("▁", " ").encode())
        if not text or b"".join(bytes_a) != want or b"".join(bytes_b) != want:
            a, b, bytes_a, bytes_b = [], [], [], []
        yield list(zip(a, bytes_a, strict=True)), list(zip(b, bytes_b, strict=True))


def ends(tokens):
    at, result = 0, []
    for _, data in tokens:
        at += len(data)
        result.append(at)
    return result


def expected(texts, paths):
    rows = []
    for a, b in plain_tokens(texts, paths):
        end_a, end_b = ends(a), ends(b)
        common = sorted(set(end_a) & set(end_b))
        groups, links, low = [], [], 0
        for high in common:
            ids_a = [k for (k, _), end in zip(a, end_a, strict=True) if low < end <= high]
            ids_b = [k for (k, _), end in zip(b, end_b, strict=True) if low < end <= high]
            groups.append(",".join(map(str, ids_a)) + "|" + ",".join(map(str, ids_b)))
            links.append((ids_a[-1], ids_b[-1]))
            low = high
        starts_a, starts_b = [0, *end_a[:-1]], [0, *end_b[:-1]]
        shared = sum(
            sa < eb and sb < ea
            for sa, ea in zip(starts_a, end_a, strict=False)
            for sb, eb in zip(starts_b, end_b, strict=False)
        ) if len(a) < 400 else None
        rows.append((len(a), len(b), links, ";".join(groups), shared))
    return rows


def test_alignment_equals_plain_loops(spark, paths):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs = docs.withColumns({"links": F.lit("clash"), "row": F.lit(1), "a": F.lit(2)})
    aligned = alignment.align_tokens(docs, *paths)
    found = {r.doc_id: r for r in aligned.collect()}
    want = expected(texts, paths)
    assert len(found) == len(texts)
    for k, (n_a, n_b, links, groups, shared) in enumerate(want):
        r = found[k]
        assert (r.n_a, r.n_b, [tuple(x) for x in r.links], r.groups) == (n_a, n_b, links, groups), texts[k]
        assert shared is None or r.n_overlaps == shared


def test_document_query(spark, paths, tmp_dir):
    texts = corpus(40)
    rows = [*enumerate(texts), (3, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    want = expected([text for _, text in rows], paths)
    counts = Counter(link for _, _, links, _, _ in want for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    answers = sorted(
        (
            key,
            n_a,
            n_b,
            len(links),
            len(links),
            sum(counts[link] == most[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(groups.encode()).hexdigest() if n_a else "",
        )
        for (key, _), (n_a, n_b, links, groups, _) in zip(rows, want, strict=True)
    )
    found = alignment.document_alignment(spark, tmp_dir).drop("n_overlaps").collect()
    assert sorted(map(tuple, found)) == answers


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_tokens(docs, *paths)).count() == 0
