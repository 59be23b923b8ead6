import hashlib
import os
import random

import tiktoken

from corpusflow.llm import bytepairs, jobs

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library() -> tiktoken.Encoding:
    ranks = bytepairs.read_ranks(RANK_FILE)
    return tiktoken.Encoding("same", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    alphabets = ["ab", "the cat sat", "éàüß ñ", "漢字かな", " \n\t\r\x0b\x1c\x85 ", "0123½٣", "!?.,'’“-_", "👍🏽👩‍💻", "\0\x7f", "'s'll've"]
    alphabets.append(bytepairs.newer_characters()[1:11].encode().decode("unicode_escape") + " a1")
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    # Long pieces without a place to split.
    texts += ["a" * 5000, "ab" * 3000, "漢" * 2000, " " * 3001 + "x", "".join(rng.choice("abcdefgh") for _ in range(20_000))]
    return [*texts, None, "", "<|endoftext|>"]


def test_ids_equal_those_of_the_tokenizer_library_and_decode_to_the_text(spark):
    texts, same = odd_texts(), library()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(0, "again", "x")], "doc_id int, text string, ids string")
    ranks = bytepairs.read_ranks(RANK_FILE)
    found = bytepairs.decode(bytepairs.encode(docs.withColumn("doc_id", docs.doc_id.cast("long")), ranks), ranks).collect()
    by_id = {r["doc_id"]: r for r in found if r["ids"] != same.encode_ordinary("again")}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        assert by_id[i]["ids"] == same.encode_ordinary(text or ""), text
        assert bytes(by_id[i]["decoded"]) == (text or "").encode()
    assert bytepairs.encode(docs.where("false"), ranks).collect() == []


def test_digests_of_whole_documents(spark, data_root):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    same = library()
    for row in jobs.encode_and_decode(spark, f"{data_root}/sf0.001", RANK_FILE).collect():
        ids = same.encode_ordinary(docs[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(docs[row["doc_id"]].encode()).hexdigest()
