"""Roll-ups across the analyses: root causes, facility scorecards and lot actions.

Every report here is built at lot or facility grain. The pick feed is first
reduced map-side to per-lot (or per product, facility and lot) totals, and
per-entity signals from several analyses are combined with one union and one
grouping instead of a chain of outer joins. No line-level row is joined to
anything, so a lot holding a large share of the feed costs no more than any
other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.measures import days_between, row_count
from lotledger.operators.current_state import ORDER_LINE_STATUS_UPSERT_SQL
from lotledger.operators.aging import AS_OF, HIGH_RISK, STALLED, stalled_order_flags
from lotledger.operators.excursions import excursion_lots, units_at_risk
from lotledger.operators.fefo import picked_by_combination, with_earlier_lots
from lotledger.operators.quality import dq_boh_exceeds_received
from lotledger.operators.reconciliation import NEEDS_INVESTIGATION, reconcile, with_lines_sql
from lotledger.sources.tables import InventoryTables

FEFO = "FEFO"
TEMPERATURE = "TEMPERATURE"
STALLED_CAUSE = "STALLED"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stalled_by_lot_row(lines: DataFrame, lots: DataFrame, as_of: str = AS_OF, stall_days: int = 2, risk_days: int = 60) -> DataFrame:
    """Stalled lines summed per (line facility, lot row), with that lot row's expiry and risk.

    Equivalent to grouping ``stalled_order_detail`` rows, but the feed is
    reduced to per-lot totals before it meets the lot master.
    """
    stalled = stalled_order_flags(lines, as_of, stall_days).where(F.col("stalled_flag") == STALLED)
    per_lot = stalled.groupBy("lot_id", "facility").agg(
        row_count(stalled).alias("stalled_lines"), F.sum("qty_fulfilled").alias("stalled_units")
    )
    joined = per_lot.join(lots.select("lot_id", F.col("facility").alias("lot_facility"), "expiration_date"), "lot_id")
    to_expiry = days_between(F.col("expiration_date"), F.lit(as_of).cast("date"))
    return joined.withColumn("days_to_expiry", to_expiry).withColumn(
        "high_risk", F.coalesce(F.col("days_to_expiry") <= F.lit(risk_days), F.lit(False))
    )


def _fefo_units(lines: DataFrame, lots: DataFrame, boh: DataFrame) -> DataFrame:
    pairs = with_earlier_lots(picked_by_combination(lines), lots, boh)
    return pairs.agg(F.sum("units").alias("unit_impact"))


def root_cause_ranking(
    t: InventoryTables, as_of: str = AS_OF, stall_days: int = 2, risk_days: int = 60, unit_value: int = 10
) -> DataFrame:
    """Units touched by wrong-lot picks, temperature breaches and stalled orders, ranked.

    The causes overlap (a line can be all three), so they are ranked and never
    added together. Ties share a rank. Dollars are shown for stalled orders
    only, at ``unit_value`` per unit.
    """
    fefo = _fefo_units(t.lines, t.lots, t.boh).select(F.lit(FEFO).alias("root_cause"), "unit_impact")
    temp = units_at_risk(t.skus, t.lots, t.lines).agg(F.sum("units_at_risk").alias("unit_impact")).select(
        F.lit(TEMPERATURE).alias("root_cause"), "unit_impact"
    )
    stalled = stalled_by_lot_row(t.lines, t.lots, as_of, stall_days, risk_days).agg(
        F.sum("stalled_units").alias("unit_impact")
    ).select(F.lit(STALLED_CAUSE).alias("root_cause"), "unit_impact")
    causes = _union_all([fefo, temp, stalled]).select(
        "root_cause", F.coalesce(F.col("unit_impact"), F.lit(0)).cast("long").alias("unit_impact")
    )
    # Three rows: the only window here without a partition key.
    ranked = causes.withColumn("impact_rank", F.rank().over(Window.orderBy(F.col("unit_impact").desc())).cast("int"))
    return ranked.select(
        "impact_rank",
        "root_cause",
        "unit_impact",
        F.when(F.col("root_cause") == STALLED_CAUSE, F.col("unit_impact") * F.lit(unit_value)).cast("long").alias("dollar_exposure"),
    ).orderBy("impact_rank", "root_cause")


def distinct_units_affected(t: InventoryTables, as_of: str = AS_OF, stall_days: int = 2) -> DataFrame:
    """Feed rows touched by any root cause, each counted once, per combination of causes."""
    open_stalled = F.coalesce(
        (F.col("lifecycle_status") != F.lit("Completed"))
        & (days_between(F.lit(as_of).cast("date"), F.col("order_date")) > F.lit(stall_days)),
        F.lit(False),
    )
    per_combo = t.lines.groupBy("sku_id", "facility", "lot_id", open_stalled.alias("open_stalled")).agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum("qty_fulfilled").alias("units")
    )
    keys = per_combo.select("sku_id", "facility", "lot_id").distinct()
    fefo = with_earlier_lots(keys, t.lots, t.boh, how="left_semi").select("sku_id", "facility", "lot_id").distinct()
    fefo = fefo.withColumn("fefo", F.lit(True))
    breached = excursion_lots(t.skus, t.lots).select("lot_id").distinct().withColumn("temperature", F.lit(True))
    known = t.lots.select("lot_id").where(F.col("lot_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    flagged = (
        per_combo.join(fefo, ["sku_id", "facility", "lot_id"], "left")
        .join(breached, "lot_id", "left")
        .join(known, "lot_id", "left")
        .select(
            F.coalesce(F.col("fefo"), F.lit(False)).alias("fefo"),
            F.coalesce(F.col("temperature"), F.lit(False)).alias("temperature"),
            (F.col("open_stalled") & F.coalesce(F.col("known"), F.lit(False))).alias("stalled"),
            "line_rows",
            "units",
        )
    )
    return (
        flagged.where(F.col("fefo") | F.col("temperature") | F.col("stalled"))
        .groupBy("fefo", "temperature", "stalled")
        .agg(F.sum("line_rows").cast("long").alias("line_rows"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"))
    )


def facility_risk_scorecard(
    t: InventoryTables, as_of: str = AS_OF, stall_days: int = 2, risk_days: int = 60, unit_tolerance: int = 5, pct_tolerance: float = 3
) -> DataFrame:
    """One compliance and operational risk line per facility of the lot master."""
    zero = F.lit(0).cast("long")
    none_worst = F.lit(None).cast("struct<neg_abs:bigint,lot_id:string,variance_units:bigint,variance_pct:double>")

    def frame(df: DataFrame, facility: str, **cols) -> DataFrame:
        base = {
            "in_master": F.lit(0),
            "excess": zero,
            "unknown": zero,
            "breached": zero,
            "stalled": zero,
            "high": zero,
            "worst": none_worst,
        }
        base.update(cols)
        return df.select(F.col(facility).alias("facility"), *[v.alias(k) for k, v in base.items()])

    lots = t.lots.where(F.col("facility").isNotNull())
    stalled = stalled_by_lot_row(t.lines, t.lots, as_of, stall_days, risk_days)
    recon = reconcile(t.lots, t.boh, t.counts, t.lines, unit_tolerance, pct_tolerance).where(
        F.col("variance_units").isNotNull()
    )
    parts = [
        frame(lots, "facility", in_master=F.lit(1), unknown=F.col("excursion_flag").isNull().cast("long")),
        frame(dq_boh_exceeds_received(t.boh, t.lots), "facility", excess=F.col("excess_qty")),
        frame(excursion_lots(t.skus, t.lots), "facility", breached=F.lit(1).cast("long")),
        frame(
            stalled,
            "facility",
            stalled=F.col("stalled_lines"),
            high=F.when(F.col("high_risk"), F.col("stalled_lines")).otherwise(zero),
        ),
        frame(
            recon,
            "facility",
            worst=F.struct(
                (-F.abs(F.col("variance_units"))).alias("neg_abs"),
                F.col("lot_id"),
                F.col("variance_units"),
                F.col("variance_pct"),
            ),
        ),
    ]
    combined = _union_all(parts).groupBy("facility").agg(
        F.max("in_master").alias("in_master"),
        F.sum("excess").alias("receiving_excess_units"),
        F.sum("unknown").alias("unknown_temp_lots"),
        F.sum("breached").alias("breached_lots"),
        F.sum("stalled").alias("stalled_lines"),
        F.sum("high").alias("high_risk_lines"),
        F.min("worst").alias("worst"),
    )
    return combined.where(F.col("in_master") == 1).select(
        "facility",
        *[
            F.coalesce(F.col(c), zero).cast("long").alias(c)
            for c in ["receiving_excess_units", "unknown_temp_lots", "breached_lots", "stalled_lines", "high_risk_lines"]
        ],
        F.col("worst.lot_id").alias("worst_variance_lot"),
        F.col("worst.variance_units").alias("worst_variance_units"),
        F.col("worst.variance_pct").alias("worst_variance_pct"),
    )


ACTION_RULES = (
    # (action, priority) in match order: the first rule that holds wins.
    ("HOLD", 3),
    ("RECEIVING_AUDIT", 2),
    ("INVESTIGATE", 4),
    ("SHIP_NOW", 1),
    ("RECOUNT", 5),
)


def lot_action_list(
    t: InventoryTables, as_of: str = AS_OF, stall_days: int = 2, risk_days: int = 60, unit_tolerance: int = 5, pct_tolerance: float = 3
) -> DataFrame:
    """One prioritised action per troubled lot.

    Rules in match order, so an unsafe lot is never told to ship:
    HOLD (breached, or stalled on an already expired lot; units = all units
    picked from the lot), RECEIVING_AUDIT (opening stock above receipts;
    largest excess), INVESTIGATE (no temperature flag; largest opening stock),
    SHIP_NOW (high-risk stalled lines; their units), RECOUNT (flagged
    reconciliation; largest absolute variance). Sorted by priority, units
    descending, lot.
    """
    zero = F.lit(0).cast("long")
    false = F.lit(False)
    defaults = {
        "in_master": false,
        "facility": F.lit(None).cast("string"),
        "breached": false,
        "expired_stalled": false,
        "high_risk": false,
        "ship_units": F.lit(None).cast("long"),
        "excess": F.lit(None).cast("long"),
        "null_flag": false,
        "boh_max": F.lit(None).cast("long"),
        "variance_max": F.lit(None).cast("long"),
        "feed_units": F.lit(None).cast("long"),
    }

    def frame(df: DataFrame, **cols) -> DataFrame:
        values = dict(defaults)
        values.update(cols)
        return df.where(F.col("lot_id").isNotNull()).select("lot_id", *[v.alias(k) for k, v in values.items()])

    stalled = stalled_by_lot_row(t.lines, t.lots, as_of, stall_days, risk_days)
    recon = reconcile(t.lots, t.boh, t.counts, t.lines, unit_tolerance, pct_tolerance).where(
        F.col("variance_flag") == NEEDS_INVESTIGATION
    )
    feed = t.lines.groupBy("lot_id").agg(F.sum("qty_fulfilled").alias("units"))
    parts = [
        frame(t.lots, in_master=F.lit(True), facility=F.col("facility"), null_flag=F.col("excursion_flag").isNull()),
        frame(excursion_lots(t.skus, t.lots), breached=F.lit(True)),
        frame(
            stalled,
            expired_stalled=F.coalesce(F.col("days_to_expiry") < 0, false),
            high_risk=F.col("high_risk"),
            ship_units=F.when(F.col("high_risk"), F.col("stalled_units")),
        ),
        frame(dq_boh_exceeds_received(t.boh, t.lots), excess=F.col("excess_qty")),
        frame(t.boh, boh_max=F.col("boh_qty")),
        frame(recon, variance_max=F.abs(F.col("variance_units"))),
        frame(feed, feed_units=F.col("units")),
    ]
    signals = _union_all(parts).groupBy("lot_id").agg(
        F.max("in_master").alias("in_master"),
        F.min("facility").alias("facility"),
        F.max("breached").alias("breached"),
        F.max("expired_stalled").alias("expired_stalled"),
        F.max("high_risk").alias("high_risk"),
        F.sum("ship_units").alias("ship_units"),
        F.max("excess").alias("excess"),
        F.max("null_flag").alias("null_flag"),
        F.max("boh_max").alias("boh_max"),
        F.max("variance_max").alias("variance_max"),
        F.sum("feed_units").alias("feed_units"),
    )
    c = F.col
    action = (
        F.when(c("breached") | c("expired_stalled"), F.lit("HOLD"))
        .when(c("excess").isNotNull(), F.lit("RECEIVING_AUDIT"))
        .when(c("null_flag"), F.lit("INVESTIGATE"))
        .when(c("high_risk"), F.lit("SHIP_NOW"))
        .when(c("variance_max").isNotNull(), F.lit("RECOUNT"))
    )
    priority = F.lit(None).cast("int")
    for name, rank in reversed(ACTION_RULES):
        priority = F.when(c("action") == name, F.lit(rank)).otherwise(priority)
    units = (
        F.when(c("action") == "HOLD", c("feed_units"))
        .when(c("action") == "RECEIVING_AUDIT", c("excess"))
        .when(c("action") == "INVESTIGATE", c("boh_max"))
        .when(c("action") == "SHIP_NOW", c("ship_units"))
        .when(c("action") == "RECOUNT", c("variance_max"))
    )
    return (
        signals.withColumn("action", action)
        .where(c("action").isNotNull())
        .select(
            priority.cast("int").alias("priority"),
            "lot_id",
            "facility",
            "action",
            F.coalesce(units, zero).cast("long").alias("units_affected"),
        )
        .orderBy(c("priority").asc(), c("units_affected").desc(), c("lot_id").asc())
    )


# DuckDB statements of the same results, built from the per-analysis statements.
def _reports_sql() -> dict[str, str]:
    from lotledger.operators.aging import STALLED_DETAIL_ROWS_SQL, STALLED_ORDER_BREAKDOWN_SQL
    from lotledger.operators.excursions import EXCURSION_LOTS_SQL, UNITS_AT_RISK_SQL
    from lotledger.operators.fefo import AVAILABLE_LOTS_SQL, FEFO_SUMMARY_SQL
    from lotledger.operators.quality import DQ_BOH_EXCEEDS_RECEIVED_SQL
    from lotledger.operators.reconciliation import RECONCILIATION_ROWS_SQL

    ranking = f"""
WITH c AS (
  SELECT 'FEFO' AS root_cause,
         CAST(coalesce((SELECT sum(total_units_violated) FROM ({FEFO_SUMMARY_SQL}) s), 0) AS BIGINT) AS unit_impact
  UNION ALL
  SELECT 'TEMPERATURE', CAST(coalesce((SELECT sum(units_at_risk) FROM ({UNITS_AT_RISK_SQL}) u), 0) AS BIGINT)
  UNION ALL
  SELECT 'STALLED', CAST(coalesce((SELECT sum(total_units) FROM ({STALLED_ORDER_BREAKDOWN_SQL}) b), 0) AS BIGINT)
)
SELECT CAST(rank() OVER (ORDER BY unit_impact DESC) AS INTEGER) AS impact_rank, root_cause, unit_impact,
       CASE WHEN root_cause = 'STALLED' THEN unit_impact * 10 END AS dollar_exposure
FROM c ORDER BY impact_rank, root_cause
"""
    affected = f"""
SELECT fefo, temperature, stalled, count(*) AS line_rows, CAST(coalesce(sum(qty_fulfilled), 0) AS BIGINT) AS units
FROM (
  SELECT o.qty_fulfilled,
         EXISTS (SELECT 1 FROM inv_lots l JOIN ({AVAILABLE_LOTS_SQL}) a
                   ON a.sku_id = o.sku_id AND a.facility = o.facility AND a.lot_id <> o.lot_id
                  AND a.expiration_date < l.expiration_date
                 WHERE l.lot_id = o.lot_id) AS fefo,
         EXISTS (SELECT 1 FROM ({EXCURSION_LOTS_SQL}) e WHERE e.lot_id = o.lot_id) AS temperature,
         coalesce(o.lifecycle_status <> 'Completed' AND DATE '2026-03-17' - o.order_date > 2
                  AND EXISTS (SELECT 1 FROM inv_lots l WHERE l.lot_id = o.lot_id), false) AS stalled
  FROM inv_order_lines o
) x
WHERE fefo OR temperature OR stalled
GROUP BY fefo, temperature, stalled
"""
    scorecard = f"""
WITH f AS (SELECT DISTINCT facility FROM inv_lots WHERE facility IS NOT NULL),
ex AS (SELECT facility, sum(excess_qty) AS s FROM ({DQ_BOH_EXCEEDS_RECEIVED_SQL}) d GROUP BY facility),
unk AS (SELECT facility, count(*) AS n FROM inv_lots WHERE excursion_flag IS NULL GROUP BY facility),
br AS (SELECT facility, count(*) AS n FROM ({EXCURSION_LOTS_SQL}) e GROUP BY facility),
st AS (SELECT facility, count(*) AS n, count(*) FILTER (WHERE risk_flag = 'HIGH RISK') AS h
       FROM ({STALLED_DETAIL_ROWS_SQL}) d GROUP BY facility),
rv AS (SELECT facility, lot_id, variance_units, variance_pct,
              row_number() OVER (PARTITION BY facility
                                 ORDER BY abs(variance_units) DESC, lot_id, variance_units, variance_pct) AS rn
       FROM ({RECONCILIATION_ROWS_SQL}) r WHERE variance_units IS NOT NULL)
SELECT f.facility, CAST(coalesce(ex.s, 0) AS BIGINT) AS receiving_excess_units,
       CAST(coalesce(unk.n, 0) AS BIGINT) AS unknown_temp_lots, CAST(coalesce(br.n, 0) AS BIGINT) AS breached_lots,
       CAST(coalesce(st.n, 0) AS BIGINT) AS stalled_lines, CAST(coalesce(st.h, 0) AS BIGINT) AS high_risk_lines,
       rv.lot_id AS worst_variance_lot, rv.variance_units AS worst_variance_units,
       rv.variance_pct AS worst_variance_pct
FROM f LEFT JOIN ex ON ex.facility = f.facility LEFT JOIN unk ON unk.facility = f.facility
LEFT JOIN br ON br.facility = f.facility LEFT JOIN st ON st.facility = f.facility
LEFT JOIN rv ON rv.facility = f.facility AND rv.rn = 1
"""
    actions = f"""
WITH ids AS (SELECT DISTINCT lot_id FROM inv_lots WHERE lot_id IS NOT NULL),
exc AS (SELECT DISTINCT lot_id FROM ({EXCURSION_LOTS_SQL}) e),
sd AS ({STALLED_DETAIL_ROWS_SQL}),
he AS (SELECT DISTINCT lot_id FROM sd WHERE days_to_expiry < 0),
ship AS (SELECT lot_id, sum(qty_fulfilled) AS u FROM sd WHERE risk_flag = 'HIGH RISK' GROUP BY lot_id),
ex AS (SELECT lot_id, max(excess_qty) AS m FROM ({DQ_BOH_EXCEEDS_RECEIVED_SQL}) d GROUP BY lot_id),
nf AS (SELECT DISTINCT lot_id FROM inv_lots WHERE excursion_flag IS NULL),
bm AS (SELECT lot_id, max(boh_qty) AS m FROM inv_boh_snapshot GROUP BY lot_id),
rc AS (SELECT lot_id, max(abs(variance_units)) AS m FROM ({RECONCILIATION_ROWS_SQL}) r
       WHERE variance_flag = 'NEEDS INVESTIGATION' GROUP BY lot_id),
fu AS (SELECT lot_id, sum(qty_fulfilled) AS u FROM inv_order_lines GROUP BY lot_id),
fac AS (SELECT lot_id, min(facility) AS f FROM inv_lots GROUP BY lot_id),
a AS (
  SELECT i.lot_id, fac.f AS facility,
         CASE WHEN exc.lot_id IS NOT NULL OR he.lot_id IS NOT NULL THEN 'HOLD'
              WHEN ex.lot_id IS NOT NULL THEN 'RECEIVING_AUDIT'
              WHEN nf.lot_id IS NOT NULL THEN 'INVESTIGATE'
              WHEN ship.lot_id IS NOT NULL THEN 'SHIP_NOW'
              WHEN rc.lot_id IS NOT NULL THEN 'RECOUNT' END AS action,
         fu.u AS feed_units, ex.m AS excess, bm.m AS boh_max, ship.u AS ship_units, rc.m AS variance_max
  FROM ids i LEFT JOIN exc ON exc.lot_id = i.lot_id LEFT JOIN he ON he.lot_id = i.lot_id
  LEFT JOIN ex ON ex.lot_id = i.lot_id LEFT JOIN nf ON nf.lot_id = i.lot_id LEFT JOIN ship ON ship.lot_id = i.lot_id
  LEFT JOIN rc ON rc.lot_id = i.lot_id LEFT JOIN bm ON bm.lot_id = i.lot_id LEFT JOIN fu ON fu.lot_id = i.lot_id
  LEFT JOIN fac ON fac.lot_id = i.lot_id
)
SELECT CAST(CASE action WHEN 'HOLD' THEN 3 WHEN 'RECEIVING_AUDIT' THEN 2 WHEN 'INVESTIGATE' THEN 4
                        WHEN 'SHIP_NOW' THEN 1 ELSE 5 END AS INTEGER) AS priority,
       lot_id, facility, action,
       CAST(coalesce(CASE action WHEN 'HOLD' THEN feed_units WHEN 'RECEIVING_AUDIT' THEN excess
                                 WHEN 'INVESTIGATE' THEN boh_max WHEN 'SHIP_NOW' THEN ship_units
                                 ELSE variance_max END, 0) AS BIGINT) AS units_affected
FROM a WHERE action IS NOT NULL
ORDER BY priority, units_affected DESC, lot_id
"""
    return {"ranking": ranking, "affected": affected, "scorecard": scorecard, "actions": actions}


_SQL = _reports_sql()
ROOT_CAUSE_RANKING_SQL = _SQL["ranking"]
ROOT_CAUSE_RANKING_CURRENT_LINES_SQL = with_lines_sql(ROOT_CAUSE_RANKING_SQL, ORDER_LINE_STATUS_UPSERT_SQL)
DISTINCT_UNITS_AFFECTED_SQL = _SQL["affected"]
FACILITY_RISK_SCORECARD_SQL = _SQL["scorecard"]
LOT_ACTION_LIST_SQL = _SQL["actions"]
