"""Operators on document texts against brute-force versions, on small tables with odd rows."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from tollgate.llm import host_rules, line_dedup, mixing, packing, repeats, sharding, simhash, token_files
from tollgate.llm.pieces import read_definition
from tollgate.session import run_dir

SCHEMA = "doc_id long, text string, source string, row string, lines string, kept boolean, shard int"

MENU = "Home | Products | About us | Contact"
PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards quietly box up the jam jars for a long voyage. "


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: a shared line, a shared passage, copies, nulls, and columns named like the operators' own."""
    prose = " ".join(f"word{i} and then" for i in range(40))
    texts = [
        f"{MENU}\n{prose} more", f"  {MENU.upper()}\t\nsecond text", f"third\n{MENU}\n", None, "", "\n\n", "été ÉTÉ x\n" * 9,
        PASSAGE + "one end", "another start " + PASSAGE * 2, prose, prose, "ab " * 4000, "short", "short",
        f"tail\n{MENU}\n{MENU}"]
    rows = [(i, t, None if i == 4 else f"s{i % 3}", "x", "y", True, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def empty(docs):
    return docs.where("false")


def with_odd_rows(docs):
    """Everything twice, and a row without an id."""
    return docs.union(docs).union(docs.where("doc_id = 0").selectExpr("null", *docs.columns[1:]))


def test_shared_lines_stay_only_in_the_last_document(docs, texts):
    found = {r["row"]["doc_id"]: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert found[0].kept_text == texts[0].split("\n")[1]
    assert found[1].kept_text == "second text"
    assert found[2].kept_text == "third\n"
    assert found[14].kept_text == texts[14]
    assert (found[3].n_lines, found[4].n_lines, found[5].n_lines) == (1, 1, 3)
    assert sum(r.n_dropped for r in found.values()) == 3


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "cast(id % 7 as string) as text")
    tree = sharding.balanced_tree(20)
    rows = sharding.shard_documents(docs, tree, sharding.with_new_region(tree, 20)).toPandas()
    assert set(rows["shard"]) == set(range(20))
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {20} and 80 < len(moved) < 220


def test_host_measures_match_a_plain_count(docs, texts):
    for text in texts.values():
        words = text.encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(windows) < 400 else None
        if covered is not None:
            assert host_rules.repeated_words(words) == len(covered)
    rows = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    assert not rows[0].base_failed and not rows[12].kept and rows[11].n_repeat_words == 4000


def test_a_host_full_of_junk_is_rejected_and_a_small_one_is_not(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, "junk" if i % 10 else good, "bad") for i in range(200)]
    rows += [(1000 + 20 * h + i, good, f"h{h}") for h in range(30) for i in range(20)] + [(5000, "junk", "tiny"), (5001, good, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_rules.judge_documents(docs).where("kept").collect()}
    assert 0 not in kept and 5001 in kept and 1000 in kept


def test_fingerprint_groups_match_all_pairs(docs, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {d: simhash.fingerprint(t) for d, t in texts.items()}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {d: r.component_id for d, r in rows.items()} == group
    assert rows[3]["print"] == 0 and rows[10].component_id == 9


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_variants_meet_at_every_distance(spark, distance):
    random = np.random.default_rng(distance)
    base = [int(x) for x in random.integers(-2**63, 2**63, 40)]
    flips = [sum(1 << int(b) for b in random.choice(63, n % 5, replace=False)) for n in range(40)]
    prints = sorted({*base, *(b ^ f for b, f in zip(base, flips))})
    found = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
    near = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert {(r.a, r.b) for r in found.collect()} == near


def check_repeats(docs, texts):
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs, window=100).collect()}
    seen = set()
    for doc in sorted(texts):
        text = texts[doc].encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            gone[i:i + 100] |= text[i:i + 100] in seen
            seen.add(text[i:i + 100])
        assert bytes(rows[doc].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()


def test_repeated_passages_go_except_where_they_come_first(docs, texts):
    check_repeats(docs, texts)


def test_a_passage_in_unlike_surroundings_makes_no_large_group(spark, monkeypatch):
    """Made-up texts: one passage between random letters, and runs of one word of many lengths."""
    random, limit, sort = np.random.default_rng(3), 4000, repeats._sorted_spans
    letters = lambda n: "".join(random.choice(list("abcd "), n))
    texts = {i: letters(150) + PASSAGE * (1 + i % 2) + letters(150) if i % 4 else "ab " * (40 + i) for i in range(200)}

    def bounded(window):
        def run(batches):
            batches, sizes = list(batches), {}
            for batch in batches:
                for anchor, segment in zip(batch["anchor"].to_pylist(), batch["segment"].to_pylist()):
                    sizes[anchor] = sizes.get(anchor, 0) + len(segment)
            assert max(sizes.values(), default=0) <= limit
            return sort(window)(iter(batches))
        return run
    monkeypatch.setattr(repeats, "GROUP_BYTES", limit, raising=False)
    monkeypatch.setattr(repeats, "_sorted_spans", bounded)
    check_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts)


def test_mixed_sources_have_their_weights_and_lose_nothing(spark):
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "repeat('a ', 10) as text", "case when id < 3000 then 'big' when id < 3900 then 'mid' else 'small' end as source")
    mixed = mixing.mix_sources(docs, max_repeats=2.0).toPandas()
    uses = mixed["row"].map(lambda r: r["doc_id"]).value_counts()
    assert len(uses) == 4000 and uses.max() == 2
    tokens = mixed.groupby("source")["tokens"].sum()
    weights = mixed.groupby("source")["weight"].first()
    assert abs(tokens / tokens.sum() - weights).max() < 0.01
    early = mixed[mixed["position"] < 0.5].groupby("source")["tokens"].sum()
    assert abs(early / early.sum() - weights).max() < 0.05


def tokenizer(name):
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ids_of(definition, text):
    from tokenizers import Tokenizer
    return np.array([*Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()


def test_packed_pieces_rebuild_every_document(docs, texts):
    definition = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, definition, capacity=256).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        assert b"".join(pieces["ids"]) == ids_of(definition, texts[doc])
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert list(pieces["offset"]) == [0, *pieces["length"].cumsum()[:-1]]
        assert pieces["length"].sum() <= 256


def test_token_files_round_trip(spark, docs, texts):
    definition, path = tokenizer("byte_bpe_50k.json"), f"{run_dir(spark, 'test')}/tokens"
    token_files.write_token_files(docs, path, definition)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        assert bytes(row.ids) == ids_of(definition, texts[row.doc_id]) and row.start == start
        start += row.n_tokens
    shard = token_files.Shard(spark.read.parquet(path).orderBy("part", "shard").collect()[-1].asDict())
    tokens = shard.all_tokens()
    assert len(shard.rules) and len(shard.symbols) < len(tokens)
    assert (shard.tokens(5, 300) == tokens[5:300]).all()
    last = int(shard.doc_ids[-1])
    assert shard.document(len(shard.doc_ids) - 1).astype("<u4").tobytes() == ids_of(definition, texts[last])


def test_no_frequent_pair_is_left_in_a_token_file():
    random = np.random.default_rng(4)
    ids = np.concatenate([np.tile(random.integers(0, 50, 300), 40), random.integers(0, 9, 3000)]).astype(np.uint32)
    symbols, rules, lengths = token_files.compress(ids, 50)
    assert np.unique(symbols[:-1] << 32 | symbols[1:], return_counts=True)[1].max() < token_files.LEAST_COUNT
    assert lengths.max() > 16 and (token_files.expand(symbols, rules, 50) == ids).all()


OPERATORS = {
    "lines": line_dedup.drop_shared_lines,
    "shards": lambda d: sharding.shard_documents(d, sharding.balanced_tree(7)),
    "hosts": host_rules.judge_documents,
    "simhash": simhash.near_duplicates,
    "repeats": repeats.remove_repeats,
    "packing": lambda d: packing.pack_documents(d, tokenizer("word_bpe_49k.json"), capacity=64),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_rows_have_results(docs, name):
    assert OPERATORS[name](empty(docs)).count() == 0
    odd = with_odd_rows(docs)
    rows = OPERATORS[name](odd).count()
    assert rows >= odd.count() if name == "packing" else rows == odd.count()


def test_mixing_and_token_files_take_empty_and_repeated_rows(spark, docs):
    assert mixing.mix_sources(empty(docs), max_repeats=2.0).count() == 0
    assert mixing.mix_sources(with_odd_rows(docs), max_repeats=1.0, budget=None).count() >= 31
    for n, frame in enumerate((empty(docs), with_odd_rows(docs))):
        path = f"{run_dir(spark, 'test')}/tokens"
        token_files.write_token_files(frame, path, tokenizer("byte_bpe_50k.json"))
        assert token_files.read_token_files(spark, path).count() == 31 * n


def test_checksums_are_those_of_the_standard_library(spark):
    row = spark.sql("select crc32(cast('é' as binary)) c, sha2(cast('é' as binary), 256) s").first()
    assert row.c == zlib.crc32("é".encode()) and row.s == hashlib.sha256("é".encode()).hexdigest()
