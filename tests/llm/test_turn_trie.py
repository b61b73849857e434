"""The prefix trie of made-up conversations against one that is built turn by turn."""

import collections
import hashlib
import random
import re
import zlib

from cronica.llm import jobs, turn_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def plain_trie(rows):
    own = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(t)] for c, t in own.items()}
    opened = lambda c, h: own.get(c - c % 20, [])[:h] + own[c][h:]
    built = {c: opened(c, zlib.crc32(str(c).encode()) % 4) for c in own}
    members, below = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        below[node[:-1] if node else None].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in below[node])
    ends = lambda n: ",".join(str(c) for c in sorted(members[n]) if len(built[c]) == len(n))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


def found(turns):
    rows = turn_trie.trie(turn_trie.rebuilt(turn_trie.numbered_turns(turns))).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in rows)


def test_trie_matches_one_built_turn_by_turn(spark):
    # Made-up chat turns from a few phrases, so that many openings are shared; one conversation is very long.
    rng, rows = random.Random(5), []
    for conv in [*range(0, 90), 200, 215, 10**12]:
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "bot"]), rng.choice(["hi", "how are you", "tell  me\tmore ", "é ß x", ""]), "d", "n"))
    rows += [(7, 10 + i, "user", f"turn {i} of many", "d", "n") for i in range(700)]
    rows += [(8, 10 + i, "user", f"turn {i} of many", "d", "n") for i in range(300)]
    rows += [(11, None, None, "no number", None, None), (11, None, "user", None, None, None), (12, 0, "bot", "long " * 20000, "d", "n")]
    rows += [(13, 3, "user", "said twice", "d", "n")] * 2
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(5)) == plain_trie(rows)


def test_no_conversations_have_no_trie(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    assert found(spark.createDataFrame([(None, 1, "user", "without a conversation", "d", "n")], SCHEMA)) == []


def test_stored_conversations(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in jobs.conversation_openings(spark, sf001).collect())
    assert got == plain_trie(rows)
