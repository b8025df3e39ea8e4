"""Reporting lines of employees: depth below the head and team sizes.

Both jobs walk the reports_to graph with iterative joins: each round joins the
current frontier with the edge table, so the number of rounds is the depth of
the deepest chain, not the number of employees.  Lineage is cut with a
reliable checkpoint every few rounds so long chains keep short plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % _CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist()


def employee_reporting_depth(employees: DataFrame) -> DataFrame:
    """Depth below the head (0 when reports_to is NULL) and the head reached.

    Breadth-first from the heads: round k finds the employees whose manager
    was found in round k-1.  Employees never reached sit on a chain that
    breaks (a reports_to matching no employee) or loops; they get NULL.
    """
    # Written once, so no round repeats the scan and the de-duplication shuffle.
    edges = employees.select("employee_id", "reports_to").dropDuplicates(["employee_id"]).checkpoint(eager=True)
    frontier = edges.where(F.col("reports_to").isNull()).select(
        "employee_id", F.lit(0).alias("depth"), F.col("employee_id").alias("top_id")
    )
    found = frontier
    level = 0
    while True:
        level += 1
        nxt = (
            edges.where(F.col("reports_to").isNotNull())
            .join(
                frontier.select(F.col("employee_id").alias("reports_to"), "top_id"),
                "reports_to",
            )
            .select("employee_id", F.lit(level).alias("depth"), "top_id")
        )
        nxt = _cut(nxt, level)
        if nxt.isEmpty():
            break
        found = found.unionByName(nxt)
        frontier = nxt
    found = found.persist()
    return edges.select("employee_id").join(found, "employee_id", "left").select(
        "employee_id", F.col("depth").cast("int"), F.col("top_id").cast("bigint")
    )


def reporting_pairs(employees: DataFrame) -> DataFrame:
    """All (member, manager) pairs where manager is on member's chain, member excluded.

    Transitive closure by repeated extension: each round follows one more
    reports_to link from the newest pairs and keeps only pairs not seen
    before, so a loop stops growing once it has been walked around.
    """
    edges = (
        employees.where(F.col("reports_to").isNotNull())
        .select(F.col("employee_id").alias("member"), F.col("reports_to").alias("manager"))
        .dropDuplicates(["member"])
    )
    known_ids = employees.select(F.col("employee_id").alias("manager")).distinct()
    # Written once, so no round repeats the scan, de-duplication and id check.
    edges = edges.join(known_ids, "manager", "left_semi").where(F.col("member") != F.col("manager")).checkpoint(
        eager=True
    )
    pairs = edges
    newest = pairs
    rounds = 1
    while True:
        rounds += 1
        step = (
            newest.join(edges.select(F.col("member").alias("manager"), F.col("manager").alias("next")), "manager")
            .select("member", F.col("next").alias("manager"))
            .where(F.col("member") != F.col("manager"))
            .distinct()
            .join(pairs, ["member", "manager"], "left_anti")
        )
        step = _cut(step, rounds)
        if step.isEmpty():
            break
        pairs = _cut(pairs.unionByName(step), rounds)
        newest = step
    return pairs


def employee_team_sizes(employees: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Direct reports, whole team size and orders taken by the team and its manager.

    Orders are first counted per employee (one order_id belongs to one
    employee, copies being identical), so the team total is a sum over team
    members of small per-employee counts instead of a join of every order
    with every manager above it.
    """
    ids = employees.select("employee_id").distinct()
    direct = (
        employees.where(F.col("reports_to").isNotNull())
        .select("employee_id", "reports_to")
        .dropDuplicates(["employee_id"])
        .groupBy(F.col("reports_to").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("direct"))
    )
    pairs = reporting_pairs(employees)
    own_orders = (
        order_headers.where(F.col("employee_id").isNotNull())
        .select("employee_id", "order_id")
        .distinct()
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    team = (
        pairs.join(own_orders.withColumnRenamed("employee_id", "member"), "member", "left")
        .groupBy(F.col("manager").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("team"), F.sum(F.coalesce("n_orders", F.lit(0))).alias("team_member_orders"))
    )
    return (
        ids.join(direct, "employee_id", "left")
        .join(team, "employee_id", "left")
        .join(own_orders, "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
            F.coalesce("team", F.lit(0)).cast("bigint").alias("team"),
            (F.coalesce("team_member_orders", F.lit(0)) + F.coalesce("n_orders", F.lit(0))).cast("bigint").alias(
                "team_orders"
            ),
        )
    )


# Standard SQL stating what the two jobs above return (tests compare on DuckDB).
EMPLOYEE_REPORTING_DEPTH_SQL = """
WITH RECURSIVE walk(employee_id, depth, top_id) AS (
    SELECT employee_id, 0, employee_id FROM employees WHERE reports_to IS NULL
    UNION ALL
    SELECT e.employee_id, w.depth + 1, w.top_id FROM employees e JOIN walk w ON e.reports_to = w.employee_id
)
SELECT e.employee_id, CAST(w.depth AS INTEGER) AS depth, w.top_id
FROM employees e LEFT JOIN walk w ON w.employee_id = e.employee_id
"""
EMPLOYEE_TEAM_SIZES_SQL = """
WITH RECURSIVE up(member, manager) AS (
    SELECT employee_id, reports_to FROM employees WHERE reports_to IS NOT NULL
    UNION
    SELECT u.member, e.reports_to FROM up u JOIN employees e ON e.employee_id = u.manager
    WHERE e.reports_to IS NOT NULL
),
team AS (SELECT DISTINCT member, manager FROM up WHERE member <> manager),
own AS (SELECT employee_id, count(DISTINCT order_id) AS n FROM order_headers
        WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT e.employee_id,
       (SELECT count(*) FROM employees x WHERE x.reports_to = e.employee_id) AS direct,
       (SELECT count(*) FROM team t WHERE t.manager = e.employee_id) AS team,
       coalesce((SELECT n FROM own WHERE own.employee_id = e.employee_id), 0)
       + coalesce((SELECT sum(own.n) FROM team t JOIN own ON own.employee_id = t.member
                   WHERE t.manager = e.employee_id), 0) AS team_orders
FROM employees e
"""
