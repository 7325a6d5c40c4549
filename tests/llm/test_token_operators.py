"""Token operators against the public libraries; all texts are made up."""

import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from lakeforge.llm import token_counts, token_files
from lakeforge.llm.byte_bpe import PATTERN, ByteBpe, encode_documents, parse_ranks
from lakeforge.llm.token_files import (
    LibraryEncoder,
    WaveletMatrix,
    find_token,
    read_token_files,
    read_tokens,
    token_frequencies,
    write_token_files,
)
from lakeforge.llm.vector_dedup import near_duplicates

ODD = [None, "", " ", "  a", "a  b", "a \n b\n  c ", "x\x00 y", " \xa0b", "é" * 300, "a" * 5000, " \t\n", "don't  STOP'll",
       "\x1c \x1d a", "日本語 テキスト  🎉🎉", "a<|endoftext|>b <|startoftext|>", "é é ́x", "ΣΑΣ İstanbul ẞ", "٣٤ ½ 12"]


def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("aeiontsrhldcum'.,!?é1230 ABß\n") for _ in range(rng.randint(1, 90))) for _ in range(300)]


def test_byte_bpe_equals_the_library(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        ranks = parse_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = ByteBpe(ranks)
    for text, ids in zip(texts(), coder.encode(texts()), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert coder.decode(ids) == (text or "").encode()


def test_library_encoder_equals_whole_texts(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", "rb") as f:
        definition = f.read()
    library, coder = Tokenizer.from_str(definition.decode()), LibraryEncoder(definition, limit=100)
    for _ in range(2):
        for text in texts():
            assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_library_encoder_handles_each_piece_of_a_batch_once(tokenizer_dir, monkeypatch):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", "rb") as f:
        definition = f.read()
    library, coder, seen = Tokenizer.from_str(definition.decode()), LibraryEncoder(definition, limit=10), Counter()
    encode_piece = coder._encode_piece
    monkeypatch.setattr(coder, "_encode_piece", lambda piece: seen.update([piece]) or encode_piece(piece))
    batch = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))] * 5
    got = coder.encode_batch(pa.array(batch)).to_pylist()
    assert got == [library.encode(t, add_special_tokens=False).ids for t in batch]
    assert seen[" wordbc"] == 1 and len(seen) == 201 and max(seen.values()) <= 2  # the first word has no space


def test_library_encoder_keeps_runs_of_white_space(tokenizer_dir):
    library, rng = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), random.Random(3)
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", "rb") as f:
        coder = LibraryEncoder(f.read())
    parts = [*"   \n\t\r\x0b\x1c\x85\xa0\u2003\u3000ab1!é\0", "'s", "<|endoftext|>"]
    batch = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    assert coder.encode_batch(pa.array(batch)).to_pylist() == [
        e.ids for e in library.encode_batch(batch, add_special_tokens=False)]


def test_batches_are_cut_by_their_text(monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 4, None, "b" * 5, "c" * 50, "", "d"]})
    runs = [r.column("text").to_pylist() for r in token_files._bounded(batch)]
    assert runs == [["a" * 4, None, "b" * 5], ["c" * 50, ""], ["d"]]
    assert list(token_files._bounded(batch.slice(0, 0))) == []


def test_token_counts_equal_the_library(tokenizer_dir, monkeypatch):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", "rb") as f:
        definition = f.read()
    library, counter = Tokenizer.from_str(definition.decode()), token_counts.TokenCounter(definition)
    for chunk in (1 << 16, 7):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
        for text in texts():
            assert counter.count(text or "") == len(library.encode(text or "", add_special_tokens=False).ids)


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(0).integers(0, 50, 3000).astype(np.uint16)
    matrix = WaveletMatrix.build(values, 6)
    assert (matrix.values() == values).all()
    for at in (0, 7, 8, 511, 512, 2999):
        assert matrix.access(at) == values[at]
        assert matrix.rank(int(values[at]), at) == (values[:at] == values[at]).sum()
        assert matrix.select(int(values[at]), [(values[:at] == values[at]).sum()]).tolist() == [at]
    for value in range(64):
        assert matrix.select(value).tolist() == np.flatnonzero(values == value).tolist()
    assert matrix.rank(60, 3000) == 0 and WaveletMatrix.build(values[:0], 6).values().size == 0
    assert matrix.select(1000).size == 0 and WaveletMatrix.build(values[:0], 6).select(3).size == 0
    with pytest.raises(IndexError):
        matrix.select(60, [0])


def test_token_files_round_trip(spark, scratch, tokenizer_dir):
    path = f"file://{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    rows = [(900 - i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    write_token_files(docs.repartition(4), path, f"{scratch}/tokens", 2)
    want, start = [], 0
    for i, text, _ in reversed(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_files(spark, f"{scratch}/tokens").collect()) == sorted(want)
    ids = {i: [*library.encode(text or "", add_special_tokens=False).ids, 2] for i, text, _ in rows}
    counts = Counter(t for document in ids.values() for t in document)
    asked = [2, 50256, counts.most_common(2)[1][0], 40_000]
    assert {r.token_id: r.occurrences for r in token_frequencies(spark, f"{scratch}/tokens", asked).collect()} == {
        t: counts[t] for t in asked}
    for token in asked:
        assert sorted(tuple(r) for r in find_token(spark, f"{scratch}/tokens", token).collect()) == sorted(
            (i, at) for i, document in ids.items() for at, t in enumerate(document) if t == token)
    some = read_tokens(spark, f"{scratch}/tokens", 600, 1, 9).orderBy("position").collect()
    assert [tuple(r) for r in some] == list(enumerate(ids[600]))[1:9]
    write_token_files(docs.limit(0), path, f"{scratch}/none", 2)
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_encoding_keeps_clashing_columns_apart(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "a b", 7), (1, None, 8)], "doc_id long, text string, n_tokens long")
    got = encode_documents(docs, f"file://{tokenizer_dir}/byte_bpe_multi_50k.tiktoken").collect()
    assert sorted(r.n_tokens for r in got) == [0, 2]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((60, 16))
    x = np.concatenate([base, base[:30] + 0.05 * rng.standard_normal((30, 16)), base[:5], np.repeat(base[:1], 40, axis=0) * 3
                        + 0.1 * rng.standard_normal((40, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(linked.astype(np.float64), 8) > 0
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.95 * (linked.sum() - len(x)) <= found <= linked.sum() - len(x)
    assert np.mean([got[i].component_id == reach[i].argmax() for i in range(len(x))]) > 0.95
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(900, 906))
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_near_vectors_count_a_link_at_both_ends(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((1500, 8))
    away = rng.standard_normal(base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) / (base**2).sum(axis=1, keepdims=True) * base
    away *= np.linalg.norm(base, axis=1, keepdims=True) / np.linalg.norm(away, axis=1, keepdims=True)
    x = np.concatenate([base, 0.96 * base + 0.28 * away])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_duplicates(docs, 0.955, recall=0.8).collect()
    sizes = Counter(r.component_id for r in got)
    assert all((r.n_links > 0) == (sizes[r.component_id] > 1) for r in got)
    assert all(r.n_links < sizes[r.component_id] for r in got)
    assert sum(r.n_links for r in got) % 2 == 0


def test_near_vectors_of_every_length(spark):
    rows = [(i, [1.0, float(i), 2.0]) for i in range(0, 90, 9)] + [(100, [3.0, 4.0]), (101, [6.0, 8.0]), (102, [-4.0, 3.0]),
            (103, [3.0, 4.0]), (110, [2.0]), (111, [5.0]), (112, [-1.0]), (120, [1.0] * 5)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got if r.vec_id >= 100} == {
        100: (2, 100, True), 101: (2, 100, False), 102: (0, 102, True), 103: (2, 100, False),
        110: (1, 110, True), 111: (1, 110, False), 112: (0, 112, True), 120: (0, 120, True)}
