"""Ranking, token counts and conversation tries against plain versions of the same results."""

import binascii
import hashlib
import os
from collections import defaultdict

import duckdb
import pytest
from corpus import collected, documents, prose, words
from pyspark.sql import functions as F

from playmetrics.llm import conversation_trie, lexical_search, queries, token_counts

TURNS = "conv_id long, turn long, role string, text string"


def folder_of(tmp_dir, **tables):
    for name, frame in tables.items():
        frame.write.parquet(f"{tmp_dir}/{name}.parquet")
    return tmp_dir


def ranked_by_sql(folder, pattern):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet{pattern}'")
    return sorted(con.execute(lexical_search.RANK_DOCUMENTS_SQL).fetchall(), key=str)


def test_ranking_equals_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert collected(queries.rank_documents(spark, folder)) == ranked_by_sql(folder, "")


def test_ranking_breaks_ties_by_id_over_many_small_tiles(spark, tmp_dir, monkeypatch):
    texts = [prose(20, i % 7) + " Straße 7up" for i in range(60)] + [None, "", "!?"] + [" ".join(words(3, 1) * 400)]
    items = [(1, prose(9, 3)), (2, "nowhere-to-be-found"), (3, None), (4, " ".join(words(3, 1))), (4, "7UP straße"), (5, prose(30, 5))]
    folder = folder_of(tmp_dir, documents=documents(spark, texts).repartition(5), benchmark=spark.createDataFrame(items, "item_id long, text string"))
    expected = ranked_by_sql(folder, "/*.parquet")
    assert collected(queries.rank_documents(spark, folder)) == expected
    for name, size in {"TILE_TERMS": 3, "TILE_DOCUMENTS": 4, "BLOCK_QUERIES": 2, "FINAL_GROUPS": 2}.items():
        monkeypatch.setattr(lexical_search, name, size)
    assert collected(queries.rank_documents(spark, folder)) == expected


# Made-up strings that are awkward to split or to lower-case.
AWKWARD = [
    None, "", " \t\n", "It's THEY'LL i'm 'tis o'clock''s", "<|endoftext|> a<|startoftext|>b <|endoftext", "ΟΔΥΣΣΕΥΣ Σ", "é café Å",
    "½ ² ٣ 42 1_000 __init__", "日本語のテキスト 한국어 한", "👩‍👩‍👧 🎉🎉", "\x1c\x1d a\x85b c​d　e", "İstanbul ǅ ŉ ß ẞ", "x" * 30_000, "naïve " * 3_000,
]


def expected_tokens(texts, name=queries.TOKENIZER):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]


def test_token_counts_equal_the_library(spark, monkeypatch):
    texts = AWKWARD + [prose(50 * i, i) for i in range(1, 20)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    assert collected(token_counts.count_tokens(documents(spark, texts), file)) == sorted(expected_tokens(texts), key=str)
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 100)
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARACTERS", 100)
    assert collected(token_counts.count_tokens(documents(spark, texts), file)) == sorted(expected_tokens(texts), key=str)


def test_every_character_counts_as_in_the_library():
    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    characters = [chr(i) for i in range(0x11000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(characters[i : i + 3]) + " a" + characters[i] for i in range(0, len(characters), 3)]
    assert token_counts._counter(token_counts.prepare(file))(texts) == [n for _, _, n in expected_tokens(texts)]


def test_other_tokenizers_encode_every_text_themselves(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert not token_counts.prepare(file).whole
    assert collected(token_counts.count_tokens(documents(spark, AWKWARD), file)) == sorted(expected_tokens(AWKWARD, "byte_bpe_50k.json"), key=str)


def trie_by_hand(rows):
    """Every prefix of every rebuilt conversation, gathered in dictionaries."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(said)] for conv, said in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    built = {}
    for conv, own in turns.items():
        shared = binascii.crc32(str(conv).encode()) % 9
        built[conv] = tuple(turns.get(conv - conv % 5, [])[:shared] + own[shared:])
        for depth in range(len(built[conv]) + 1):
            members[built[conv][:depth]].append(conv)
            if depth:
                children[built[conv][: depth - 1]].add(built[conv][:depth])
    leaves, saved, result = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(built[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        result.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


# Made-up chats: openings that many share, one long and one much copied conversation, gaps and odd rows.
def chats():
    rows = [(c, t, "user" if t % 2 else "bot", " ".join(words(3, (c % 3) * (t > 2) + t))) for c in range(0, 60) for t in range(1, 3 + c % 9)]
    rows += [(c, t, "user", f"copied {t}") for c in range(2_000, 2_400, 5) for t in range(4)]
    rows += [(77, t, "user", "long" + "é" * (t % 5)) for t in range(60)]
    rows += [(101, None, None, None), (101, None, "user", "first?"), (101, 1, "user", "b"), (101, 1, "user", "b"), (9_000, 5, None, "")]
    return rows


@pytest.mark.parametrize("blocks", [(512, 1024), (4, 10)])
def test_trie_equals_one_made_by_hand(spark, tmp_dir, monkeypatch, blocks):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", blocks[0])
    monkeypatch.setattr(conversation_trie, "ID_RANGE", blocks[1])
    frame = spark.createDataFrame(chats(), TURNS).withColumn("depth", F.lit("own")).repartition(4)
    folder = folder_of(tmp_dir, conversations=frame.union(frame.limit(1).withColumn("conv_id", F.lit(None).cast("long"))))
    assert collected(queries.build_conversation_trie(spark, folder)) == trie_by_hand(chats())


def test_empty_tables_give_no_rows_but_a_root_needs_a_conversation(spark, tmp_dir):
    none = spark.createDataFrame([], TURNS)
    folder = folder_of(tmp_dir, conversations=none, documents=documents(spark, []), benchmark=spark.createDataFrame([], "item_id long, text string"))
    for query in (queries.build_conversation_trie, queries.rank_documents, queries.count_tokens):
        assert query(spark, folder).collect() == []
