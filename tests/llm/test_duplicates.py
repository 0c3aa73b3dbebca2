"""Sharding, exact duplicates and near-duplicates against brute force."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import duckdb

from motorframe.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from motorframe.llm.jobs import exact_duplicates as newest_of_each_text
from motorframe.llm.near_dedup import near_duplicates
from motorframe.llm.sharding import least_loaded, shard_documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_shards_are_as_level_as_plain_longest_first(spark):
    draw = random.Random(11)
    texts = ["x" * int(draw.paretovariate(1.1) * 40) + str(i) for i in range(1500)]
    texts += texts[:300] + [None, "", ""]
    table = spark.createDataFrame([(None if i % 3 == 0 else i % 900, text) for i, text in enumerate(texts)], "doc_id long, text string")
    rows = shard_documents(table, shards=6).collect()
    assert len(rows) == len(texts) and len({(r.shard, r.slot) for r in rows}) == len(rows)
    groups, loads = Counter(), Counter()
    for text in texts:
        groups[text or ""] += len(text or "") + 16
    plain = [0] * 6
    for size in sorted(groups.values(), reverse=True):
        plain[plain.index(min(plain))] += size
    for r in rows:
        loads[r.shard] += r.size
    assert sum(loads.values()) == sum(plain)
    assert max(loads.values()) - min(loads.values()) <= max(plain) - min(plain) + 0.002 * max(plain)


def test_shards_keep_groups_together_and_stay_level(docs, no_docs, texts):
    rows = shard_documents(docs, shards=4).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    shards, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        shards[r.shard].append(r.slot)
        groups[data].add(r.shard)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert all(len(found) == 1 for found in groups.values())
    assert shard_documents(no_docs).count() == 0


def test_least_loaded_takes_the_largest_first():
    assert least_loaded([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_exact_duplicates_ignore_ascii_case_only(docs, no_docs, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").translate(LOWER)].append(doc_id)
    for keep, best in (("smallest", min), ("largest", max)):
        rows = exact_duplicates(docs, keep).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = (texts[r.doc_id] or "").translate(LOWER)
            assert (r.keep_id, r.group_size) == (best(groups[text]), len(groups[text]))
            assert r.kept == (r.doc_id == r.keep_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{sf001}/documents.parquet'")
    expected = sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, newest_of_each_text(spark, sf001).collect())) == expected


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").translate(LOWER).encode())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    for width in (2, 5):
        sets = {i: shingle_set(t, width) for i, t in texts.items()}
        component = {i: i for i in texts}
        changed = True
        while changed:
            changed = False
            for a in texts:
                for b in texts:
                    common = len(sets[a] & sets[b])
                    linked = common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common)
                    if linked and component[a] < component[b]:
                        component[b], changed = component[a], True
        rows = near_duplicates(docs, width=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
            i: (len(sets[i]), component[i], component[i] == i) for i in texts
        }
    assert near_duplicates(no_docs).count() == 0
