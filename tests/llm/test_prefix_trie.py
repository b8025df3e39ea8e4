import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from sqlmarker.llm.prefix_trie import prefix_trie, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def plain_trie(conversations):
    """Every prefix of every conversation, counted one by one."""
    nodes, children, leaves, saved, ends = defaultdict(list), Counter(), Counter(), Counter(), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
    children.update(path[:-1] for path in nodes if path)
    for path, members in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(members) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(own), len(path)): (min(nodes[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path], digest(ends[path]))
        for path, own in nodes.items()
    }


def turn_table(spark, conversations):
    rows = [(conv_id, turn, *said, "clash", "clash") for conv_id, turns in conversations.items() for turn, said in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def by_node(report):
    found = report.collect()
    nodes = {(row.conv_id, row.depth): (row.parent_conv_id, row.n_convs, row.n_children, row.n_leaves, row.saved_tokens, row.ends_sha256) for row in found}
    assert len(nodes) == len(found)
    return nodes


def test_trie_equals_a_plain_count_of_all_prefixes(spark):
    """Short alphabets share many prefixes; some conversations need several rows of columns."""
    draw = random.Random(6)
    said = [("user", "a"), ("user", "żółć"), ("assistant", "a"), ("", "")]
    conversations = {i: draw.choices(said, weights=[6, 2, 1, 1], k=draw.choice([1, 2, 3, 8, 9, 16, 17, 40])) for i in draw.sample(range(90_000), 250)}
    conversations |= {100_000 + i: [said[0]] * 16 for i in range(60)} | {200_000: [said[0]] * 700, 200_001: [("user", "long " * 5000)]}
    alone = {300_000: [], 300_001: []}
    ids = spark.createDataFrame([(conv_id,) for conv_id in [*alone, *conversations, None]], "conv_id long")
    assert by_node(trie_report(turn_table(spark, conversations), ids)) == plain_trie(conversations | alone)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 3, "user", "first"), (2, 4, "", ""), (None, 0, "user", "first")]
    turns = spark.createDataFrame([(*row, "", "") for row in rows], SCHEMA)
    first, empty = ("user", "first"), ("", "")
    assert by_node(trie_report(turns)) == plain_trie({1: [first, empty, empty], 2: [first, empty]})
    assert trie_report(turns.limit(0)).collect() == []
    assert trie_report(turns.limit(0), turns.select("conv_id")).count() == 1


def test_turns_with_the_same_number_stand_in_one_order(spark):
    rows = [(conv_id, 0, "user", text, "", "") for conv_id, texts in enumerate(["abc", "cab", "bca"]) for text in texts]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert nodes.count() == 4 and ends.select("node").distinct().count() == 1


def test_turns_from_joins_stay_with_their_conversation(spark):
    """Both parts of the turns, and the ids, are placed by conv_id already, but a small join moves one part again."""
    conversations = {i: [("user", "a")] * (4 + i % 14) for i in range(60)}
    turns = turn_table(spark, conversations).select("conv_id", "turn", "role", "text")
    ids = turns.select("conv_id").distinct()
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn"))
    placed = turns.withColumn("turn", place)
    given = placed.where("turn <= 4").withColumn("conv_id", F.explode(F.array("conv_id"))).join(ids, "conv_id", "left_semi")
    for _ in range(3):
        assert by_node(trie_report(given.unionByName(placed.where("turn > 4")), ids)) == plain_trie(conversations)
