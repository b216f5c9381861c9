"""Campaign reach, the campaign cohort, coupon usage and redemption behaviour.

Defaults follow the coupon study: observation campaigns 8, 26 and 30,
performance campaigns 13 and 16, both of type 'TypeA'; each campaign
issues 16 coupons. Every default is a keyword argument.

Campaign descriptions are compared after trimming and ignoring case
(`campaign_type`). Redemptions are counted as stored: targeting, day and
code are not checked unless a function says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import campaign_type, flag, money_sum, ratio, revenue, zero_money
from basketry.operators.joins import broadcast_if_small
from basketry.sources.readers import Tables
from basketry.sources.schemas import DEMOGRAPHIC_ATTRIBUTES

OBS_CAMPAIGNS = (8, 26, 30)
PERF_CAMPAIGNS = (13, 16)
COHORT_TYPE = "TypeA"
COUPONS_PER_CAMPAIGN = 16
AUDIT_CAMPAIGN = 8

# Campaign type of a targeting row, in DuckDB SQL, for the reference queries.
TYPE_SQL = (
    "CASE lower(trim(description)) WHEN 'typea' THEN 'TypeA' WHEN 'typeb' THEN 'TypeB' "
    "WHEN 'typec' THEN 'TypeC' ELSE trim(description) END"
)


def _typed_targets(targets: DataFrame) -> DataFrame:
    return targets.select(
        "household_key", "campaign", campaign_type(F.col("description")).alias("type")
    )


# --- reach ------------------------------------------------------------------


def campaign_reach(targets: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Targeting rows and distinct households per campaign, with its type.

    A campaign whose rows disagree on the type takes the most frequent one,
    ties to the alphabetically first. `types` keeps only rows of those types.
    """
    t = _typed_targets(targets)
    if types is not None:
        t = t.filter(F.col("type").isin(list(types)))
    best = (
        t.groupBy("campaign", "type")
        .agg(F.count("*").alias("n"))
        .groupBy("campaign")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("type"))).alias("top"))
        .select("campaign", F.col("top.type").alias("type"))
    )
    totals = t.groupBy("campaign").agg(
        F.count("*").alias("n_rows"), F.count_distinct("household_key").alias("n_households")
    )
    return totals.join(best, "campaign").select(
        "campaign", "type", "n_rows", "n_households"
    ).orderBy("campaign")


CAMPAIGN_REACH_SQL = f"""
WITH t AS (SELECT campaign, household_key, {TYPE_SQL} AS type FROM campaign_targets),
tc AS (SELECT campaign, type, COUNT(*) AS n FROM t GROUP BY 1, 2),
best AS (SELECT campaign, type FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY campaign ORDER BY n DESC, type) AS rn FROM tc)
  WHERE rn = 1)
SELECT campaign, b.type, COUNT(*) AS n_rows, COUNT(DISTINCT household_key) AS n_households
FROM t JOIN best b USING (campaign) GROUP BY campaign, b.type
"""


def campaign_type_crosstab(targets: DataFrame) -> DataFrame:
    """Targeting rows per (type, campaign) for every present type and campaign, zeros kept.

    A pivot on type fills the campaign-by-type grid (absent cells are null,
    then 0), so no cross join is needed.
    """
    t = _typed_targets(targets)
    wide = t.groupBy("campaign").pivot("type").agg(F.count(F.lit(1)))
    type_cols = [c for c in wide.columns if c != "campaign"]
    long = wide.unpivot("campaign", type_cols, "type", "n")
    return long.select(
        "type", "campaign", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    ).orderBy("type", "campaign")


CAMPAIGN_TYPE_CROSSTAB_SQL = f"""
WITH t AS (SELECT campaign, {TYPE_SQL} AS type FROM campaign_targets),
g AS (SELECT ty.type, c.campaign FROM (SELECT DISTINCT type FROM t) ty,
                                     (SELECT DISTINCT campaign FROM t) c)
SELECT g.type, g.campaign, CAST(COUNT(t.campaign) AS BIGINT) AS n
FROM g LEFT JOIN t ON t.type = g.type AND t.campaign = g.campaign GROUP BY 1, 2
"""


# --- cohort ------------------------------------------------------------------


def campaign_cohort(
    targets: DataFrame,
    obs: Sequence[int] = OBS_CAMPAIGNS,
    perf: Sequence[int] = PERF_CAMPAIGNS,
    type_: str = COHORT_TYPE,
) -> DataFrame:
    """Households targeted by at least one `obs` and one `perf` campaign of `type_`.

    One aggregation per household over the qualifying rows; repeated rows
    change nothing.
    """
    obs, perf = list(obs), list(perf)
    q = targets.filter(campaign_type(F.col("description")) == F.lit(type_)).filter(
        F.col("campaign").isin(obs + perf)
    )
    return (
        q.groupBy("household_key")
        .agg(
            F.bool_or(F.col("campaign").isin(obs)).alias("_obs"),
            F.bool_or(F.col("campaign").isin(perf)).alias("_perf"),
        )
        .filter(F.col("_obs") & F.col("_perf"))
        .select("household_key")
    )


CAMPAIGN_COHORT_SQL = f"""
WITH q AS (SELECT household_key, campaign FROM campaign_targets WHERE {TYPE_SQL} = 'TypeA')
SELECT household_key FROM q WHERE campaign IN (8, 26, 30)
INTERSECT SELECT household_key FROM q WHERE campaign IN (13, 16)
"""


def cohort_demographics(cohort: DataFrame, demographics: DataFrame) -> DataFrame:
    """Cohort households that have a demographic record, with the record as stored."""
    return demographics.join(cohort, "household_key", "left_semi").select(
        "household_key", *DEMOGRAPHIC_ATTRIBUTES
    )


COHORT_DEMOGRAPHICS_SQL = f"""
SELECT d.household_key, {", ".join("d." + a for a in DEMOGRAPHIC_ATTRIBUTES)}
FROM demographics d WHERE d.household_key IN ({CAMPAIGN_COHORT_SQL})
"""


def cohort_redeemers(
    cohort: DataFrame,
    demographics: DataFrame,
    redemptions: DataFrame,
    obs: Sequence[int] = OBS_CAMPAIGNS,
    perf: Sequence[int] = PERF_CAMPAIGNS,
) -> DataFrame:
    """Flag cohort households with demographics that redeemed in `obs` / `perf` campaigns."""
    obs, perf = list(obs), list(perf)
    households = cohort_demographics(cohort, demographics).select("household_key")
    red = (
        redemptions.filter(F.col("campaign").isin(obs + perf))
        .groupBy("household_key")
        .agg(
            F.bool_or(F.col("campaign").isin(obs)).alias("_o"),
            F.bool_or(F.col("campaign").isin(perf)).alias("_p"),
        )
    )
    return households.join(red, "household_key", "left").select(
        "household_key",
        flag(F.col("_o")).alias("redeemed_obs"),
        flag(F.col("_p")).alias("redeemed_perf"),
    )


COHORT_REDEEMERS_SQL = f"""
SELECT c.household_key,
  CAST(EXISTS (SELECT 1 FROM redemptions r WHERE r.household_key = c.household_key
               AND r.campaign IN (8, 26, 30)) AS INTEGER) AS redeemed_obs,
  CAST(EXISTS (SELECT 1 FROM redemptions r WHERE r.household_key = c.household_key
               AND r.campaign IN (13, 16)) AS INTEGER) AS redeemed_perf
FROM ({COHORT_DEMOGRAPHICS_SQL}) c
"""


# --- coupons -------------------------------------------------------------------


def coupon_usage(
    coupons: DataFrame, redemptions: DataFrame, campaigns: Sequence[int] = OBS_CAMPAIGNS
) -> DataFrame:
    """Distinct coupons offered, redeemed, and offered but never redeemed, in `campaigns`."""
    camps = list(campaigns)
    offered = (
        coupons.filter(F.col("campaign").isin(camps))
        .select("coupon_upc")
        .distinct()
        .withColumn("_o", F.lit(True))
    )
    redeemed = (
        redemptions.filter(F.col("campaign").isin(camps))
        .select("coupon_upc")
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    both = offered.join(redeemed, "coupon_upc", "full")
    return both.agg(
        F.count_if(F.col("_o").isNotNull()).alias("offered"),
        F.count_if(F.col("_r").isNotNull()).alias("redeemed"),
        F.count_if(F.col("_o").isNotNull() & F.col("_r").isNull()).alias("unredeemed"),
    )


COUPON_USAGE_SQL = """
WITH o AS (SELECT DISTINCT coupon_upc FROM coupons WHERE campaign IN (8, 26, 30)),
     r AS (SELECT DISTINCT coupon_upc FROM redemptions WHERE campaign IN (8, 26, 30))
SELECT (SELECT COUNT(*) FROM o) AS offered, (SELECT COUNT(*) FROM r) AS redeemed,
       (SELECT COUNT(*) FROM o WHERE coupon_upc NOT IN (SELECT coupon_upc FROM r)) AS unredeemed
"""


def unredeemed_coupons(
    coupons: DataFrame, redemptions: DataFrame, campaigns: Sequence[int] = OBS_CAMPAIGNS
) -> DataFrame:
    """Codes offered in `campaigns` that no redemption in any of them used.

    Matched on the code alone; n_products counts the products the code covers.
    """
    camps = list(campaigns)
    redeemed = redemptions.filter(F.col("campaign").isin(camps)).select("coupon_upc").distinct()
    return (
        coupons.filter(F.col("campaign").isin(camps))
        .join(redeemed, "coupon_upc", "left_anti")
        .groupBy("coupon_upc")
        .agg(F.count_distinct("product_id").alias("n_products"))
    )


UNREDEEMED_COUPONS_SQL = """
SELECT coupon_upc, COUNT(DISTINCT product_id) AS n_products FROM coupons
WHERE campaign IN (8, 26, 30)
  AND coupon_upc NOT IN (SELECT coupon_upc FROM redemptions WHERE campaign IN (8, 26, 30))
GROUP BY 1
"""


# --- audit and anomalies -------------------------------------------------------


def _household_days(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Lines on campaign days, aggregated to (household_key, day): line count and revenue.

    Shrinks the line table by the basket size before any join, and the
    partial aggregation keeps a very large household to one row per task.
    """
    days = broadcast_if_small(campaign_days(campaigns).select("day").distinct())
    return lines.join(days, "day", "left_semi").groupBy("household_key", "day").agg(
        F.count("*").alias("n_lines"), money_sum(revenue()).alias("rev")
    )


def campaign_audit(
    campaigns: DataFrame,
    targets: DataFrame,
    redemptions: DataFrame,
    lines: DataFrame,
    campaign: int = AUDIT_CAMPAIGN,
) -> DataFrame:
    """Drill-down of one campaign's redeemers.

    Per household with a redemption of the campaign: its redemptions, distinct
    codes, redemptions inside the validity period, whether it was targeted,
    and its purchase lines and revenue during the period. The period is one
    row of the campaign table, read first so the day filter reaches the scan.
    """
    period = campaigns.filter(F.col("campaign") == campaign).select("start_day", "end_day").first()
    start, end = (period.start_day, period.end_day) if period is not None else (None, None)
    red = redemptions.filter(F.col("campaign") == campaign)
    in_period = (
        F.col("day").between(start, end) if start is not None else F.lit(False)
    )
    per_hh = red.groupBy("household_key").agg(
        F.count("*").alias("n_redemptions"),
        F.count_distinct("coupon_upc").alias("n_coupons"),
        F.count_if(in_period).alias("in_window"),
    )
    targeted = (
        targets.filter(F.col("campaign") == campaign)
        .select("household_key")
        .distinct()
        .withColumn("_t", F.lit(True))
    )
    if start is not None:
        spend = (
            lines.filter(F.col("day").between(start, end))
            .groupBy("household_key")  # before any join, so a very large household is one row
            .agg(F.count("*").alias("n_lines"), money_sum(revenue()).alias("rev"))
        )
    else:
        spend = per_hh.select("household_key").limit(0).select(
            "household_key", F.lit(0).cast("bigint").alias("n_lines"), zero_money().alias("rev")
        )
    return (
        per_hh.join(targeted, "household_key", "left")
        .join(spend, "household_key", "left")
        .select(
            "household_key",
            F.lit(start).cast("int").alias("start_day"),
            F.lit(end).cast("int").alias("end_day"),
            "n_redemptions",
            "n_coupons",
            "in_window",
            F.coalesce("_t", F.lit(False)).alias("targeted"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("rev", zero_money()).alias("rev"),
        )
    )


CAMPAIGN_AUDIT_SQL = """
WITH p AS (SELECT start_day, end_day FROM campaigns WHERE campaign = 8),
r AS (SELECT household_key, COUNT(*) AS n_redemptions, COUNT(DISTINCT coupon_upc) AS n_coupons,
             COUNT(*) FILTER (WHERE day BETWEEN (SELECT start_day FROM p) AND (SELECT end_day FROM p)) AS in_window
      FROM redemptions WHERE campaign = 8 GROUP BY 1),
l AS (SELECT household_key, COUNT(*) AS n_lines,
             SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS rev
      FROM basket_lines WHERE day BETWEEN (SELECT start_day FROM p) AND (SELECT end_day FROM p)
      GROUP BY 1)
SELECT r.household_key, (SELECT start_day FROM p) AS start_day, (SELECT end_day FROM p) AS end_day,
       r.n_redemptions, r.n_coupons, r.in_window,
       EXISTS (SELECT 1 FROM campaign_targets t WHERE t.household_key = r.household_key
               AND t.campaign = 8) AS targeted,
       CAST(COALESCE(l.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(COALESCE(l.rev, 0) AS DECIMAL(38,2)) AS rev
FROM r LEFT JOIN l USING (household_key)
"""


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """(campaign, day) for every day of every campaign's inclusive validity period.

    Its size is the number of campaigns times their period length; callers
    broadcast it only after checking that size.
    """
    return campaigns.select(
        "campaign", F.explode(F.sequence("start_day", "end_day")).alias("day")
    )


def campaign_window_spend(
    campaigns: DataFrame, targets: DataFrame, lines: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Per campaign: targeted households, their lines and revenue in its period, and
    redemptions of the campaign made in the period.

    Lines are first reduced to household-days, then matched to the campaigns
    running on that day with an equi-join on day against the broadcast
    campaign calendar, then restricted to (household, campaign) pairs that
    were targeted.
    """
    targeted = targets.select("household_key", "campaign").distinct()
    n_targeted = targeted.groupBy("campaign").agg(F.count("*").alias("targeted"))
    cal = broadcast_if_small(campaign_days(campaigns))
    spend = (
        _household_days(lines, campaigns)
        .join(cal, "day")
        .join(targeted, ["household_key", "campaign"], "left_semi")
        .groupBy("campaign")
        .agg(F.sum("n_lines").alias("n_lines"), money_sum(F.col("rev")).alias("rev"))
    )
    periods = campaigns.select("campaign", "start_day", "end_day")
    reds = (
        redemptions.join(broadcast_if_small(periods), "campaign")
        .filter(F.col("day").between(F.col("start_day"), F.col("end_day")))
        .groupBy("campaign")
        .agg(F.count("*").alias("redemptions_in_period"))
    )
    return (
        campaigns.select("campaign")
        .join(n_targeted, "campaign", "left")
        .join(spend, "campaign", "left")
        .join(reds, "campaign", "left")
        .select(
            "campaign",
            F.coalesce("targeted", F.lit(0)).cast("bigint").alias("targeted"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("rev", zero_money()).alias("rev"),
            F.coalesce("redemptions_in_period", F.lit(0)).cast("bigint").alias(
                "redemptions_in_period"
            ),
        )
        .orderBy("campaign")
    )


CAMPAIGN_WINDOW_SPEND_SQL = """
WITH t AS (SELECT DISTINCT household_key, campaign FROM campaign_targets),
s AS (SELECT c.campaign, COUNT(*) AS n_lines,
             SUM(b.sales_value - (COALESCE(b.retail_disc, 0) + b.coupon_match_disc)) AS rev
      FROM campaigns c JOIN t ON t.campaign = c.campaign
      JOIN basket_lines b ON b.household_key = t.household_key
                         AND b.day BETWEEN c.start_day AND c.end_day
      GROUP BY 1),
r AS (SELECT c.campaign, COUNT(*) AS n FROM campaigns c JOIN redemptions r
        ON r.campaign = c.campaign AND r.day BETWEEN c.start_day AND c.end_day GROUP BY 1),
n AS (SELECT campaign, COUNT(*) AS targeted FROM t GROUP BY 1)
SELECT c.campaign, CAST(COALESCE(n.targeted, 0) AS BIGINT) AS targeted,
       CAST(COALESCE(s.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(38,2)) AS rev,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS redemptions_in_period
FROM campaigns c LEFT JOIN n USING (campaign) LEFT JOIN s USING (campaign)
LEFT JOIN r USING (campaign)
"""


def campaign_uplift(campaigns: DataFrame, targets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per campaign: mean spend in its validity period of targeted and of
    untargeted buying households, and the difference (targeted minus untargeted).

    A household is a buyer of a campaign's period if it has a purchase line on
    one of its days; its spend is its net revenue over those days. The
    difference is a plain comparison of the two groups, not a causal effect:
    campaigns target households chosen for their value.

    Lines are reduced to household-days, matched to the campaigns running
    that day through the size-checked campaign calendar, summed per
    (campaign, household) and flagged by a join to the distinct targeting
    pairs.
    """
    pairs = targets.select("household_key", "campaign").distinct().withColumn("_t", F.lit(True))
    cal = broadcast_if_small(campaign_days(campaigns))
    buyers = (
        _household_days(lines, campaigns)
        .join(cal, "day")
        .groupBy("campaign", "household_key")
        .agg(money_sum(F.col("rev")).alias("rev"))
        .join(pairs, ["household_key", "campaign"], "left")
        .withColumn("_t", F.coalesce(F.col("_t"), F.lit(False)))
    )
    t, u = F.col("_t"), ~F.col("_t")
    agg = buyers.groupBy("campaign").agg(
        F.count_if(t).alias("targeted_buyers"),
        F.count_if(u).alias("untargeted_buyers"),
        F.sum(F.when(t, F.col("rev"))).alias("_t_rev"),
        F.sum(F.when(u, F.col("rev"))).alias("_u_rev"),
    )
    t_mean = F.when(
        F.col("targeted_buyers") > 0, F.col("_t_rev").cast("double") / F.col("targeted_buyers")
    )
    u_mean = F.when(
        F.col("untargeted_buyers") > 0, F.col("_u_rev").cast("double") / F.col("untargeted_buyers")
    )
    return (
        campaigns.select("campaign", campaign_type(F.col("description")).alias("type"))
        .join(agg, "campaign", "left")
        .select(
            "campaign",
            "type",
            F.coalesce("targeted_buyers", F.lit(0)).cast("bigint").alias("targeted_buyers"),
            F.coalesce("untargeted_buyers", F.lit(0)).cast("bigint").alias("untargeted_buyers"),
            t_mean.alias("targeted_mean_spend"),
            u_mean.alias("untargeted_mean_spend"),
            (t_mean - u_mean).alias("uplift"),
        )
        .orderBy("campaign")
    )


CAMPAIGN_UPLIFT_SQL = f"""
WITH hd AS (SELECT household_key, day,
                   SUM(sales_value - (COALESCE(retail_disc, 0) + coupon_match_disc)) AS rev
            FROM basket_lines GROUP BY 1, 2),
b AS (SELECT c.campaign, hd.household_key, SUM(hd.rev) AS rev
      FROM campaigns c JOIN hd ON hd.day BETWEEN c.start_day AND c.end_day GROUP BY 1, 2),
p AS (SELECT DISTINCT household_key, campaign FROM campaign_targets),
f AS (SELECT b.campaign, b.rev, p.household_key IS NOT NULL AS t
      FROM b LEFT JOIN p ON p.household_key = b.household_key AND p.campaign = b.campaign),
a AS (SELECT campaign, COUNT(*) FILTER (WHERE t) AS tn, COUNT(*) FILTER (WHERE NOT t) AS un,
             CAST(SUM(rev) FILTER (WHERE t) AS DOUBLE) AS tr,
             CAST(SUM(rev) FILTER (WHERE NOT t) AS DOUBLE) AS ur
      FROM f GROUP BY 1)
SELECT c.campaign, {TYPE_SQL} AS type,
       CAST(COALESCE(a.tn, 0) AS BIGINT) AS targeted_buyers,
       CAST(COALESCE(a.un, 0) AS BIGINT) AS untargeted_buyers,
       a.tr / NULLIF(a.tn, 0) AS targeted_mean_spend,
       a.ur / NULLIF(a.un, 0) AS untargeted_mean_spend,
       a.tr / NULLIF(a.tn, 0) - a.ur / NULLIF(a.un, 0) AS uplift
FROM campaigns c LEFT JOIN a USING (campaign)
"""


def coupon_product_reach(
    campaigns: DataFrame, targets: DataFrame, coupons: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per campaign: distinct products its coupons cover, how many of them its
    targeted households bought during its validity period, and that share in percent.

    Lines are first narrowed to products that carry any coupon (a semi-join
    to the distinct coupon products) and reduced to distinct
    (household, day, product), then matched to the campaigns running that
    day through the size-checked calendar and kept only where the household
    was targeted by the campaign and the product is one of its coupons'.
    """
    cp = coupons.select("campaign", "product_id").distinct()
    pairs = targets.select("household_key", "campaign").distinct()
    cal = broadcast_if_small(campaign_days(campaigns))
    bought = (
        lines.select("household_key", "day", "product_id")
        .join(cp.select("product_id").distinct(), "product_id", "left_semi")
        .distinct()
        .join(cal, "day")
        .join(pairs, ["household_key", "campaign"], "left_semi")
        .join(cp, ["campaign", "product_id"], "left_semi")
        .select("campaign", "product_id")
        .distinct()
        .groupBy("campaign")
        .agg(F.count("*").alias("bought_products"))
    )
    offered = cp.groupBy("campaign").agg(F.count("*").alias("coupon_products"))
    n_off = F.coalesce(F.col("coupon_products"), F.lit(0)).cast("bigint")
    n_got = F.coalesce(F.col("bought_products"), F.lit(0)).cast("bigint")
    return (
        campaigns.select("campaign")
        .join(offered, "campaign", "left")
        .join(bought, "campaign", "left")
        .select(
            "campaign",
            n_off.alias("coupon_products"),
            n_got.alias("bought_products"),
            F.when(n_off > 0, n_got * 100.0 / n_off).alias("share_pct"),
        )
        .orderBy("campaign")
    )


COUPON_PRODUCT_REACH_SQL = """
WITH cp AS (SELECT DISTINCT campaign, product_id FROM coupons),
p AS (SELECT DISTINCT household_key, campaign FROM campaign_targets),
b AS (SELECT DISTINCT c.campaign, l.product_id
      FROM basket_lines l JOIN campaigns c ON l.day BETWEEN c.start_day AND c.end_day
      JOIN p ON p.household_key = l.household_key AND p.campaign = c.campaign
      JOIN cp ON cp.campaign = c.campaign AND cp.product_id = l.product_id),
o AS (SELECT campaign, COUNT(*) AS n FROM cp GROUP BY 1),
g AS (SELECT campaign, COUNT(*) AS n FROM b GROUP BY 1)
SELECT c.campaign, CAST(COALESCE(o.n, 0) AS BIGINT) AS coupon_products,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS bought_products,
       CASE WHEN COALESCE(o.n, 0) > 0 THEN COALESCE(g.n, 0) * 100.0 / o.n END AS share_pct
FROM campaigns c LEFT JOIN o USING (campaign) LEFT JOIN g USING (campaign)
"""


def redemption_anomalies(
    redemptions: DataFrame, campaigns: DataFrame, targets: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Redemption rows (repeats kept) breaking a campaign rule, with one flag per rule."""
    tgt = targets.select("household_key", "campaign").distinct().withColumn("_t", F.lit(True))
    cpn = coupons.select("coupon_upc", "campaign").distinct().withColumn("_c", F.lit(True))
    periods = campaigns.select("campaign", "start_day", "end_day")
    flagged = (
        redemptions.join(tgt, ["household_key", "campaign"], "left")
        .join(cpn, ["coupon_upc", "campaign"], "left")
        .join(broadcast_if_small(periods), "campaign", "left")
        .select(
            "household_key",
            "day",
            "coupon_upc",
            "campaign",
            F.col("_t").isNull().alias("untargeted"),
            (
                F.col("start_day").isNotNull()
                & ((F.col("day") < F.col("start_day")) | (F.col("day") > F.col("end_day")))
            ).alias("off_period"),
            F.col("_c").isNull().alias("unknown_code"),
        )
    )
    return flagged.filter(F.col("untargeted") | F.col("off_period") | F.col("unknown_code"))


REDEMPTION_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT r.household_key, r.day, r.coupon_upc, r.campaign,
    NOT EXISTS (SELECT 1 FROM campaign_targets t WHERE t.household_key = r.household_key
                AND t.campaign = r.campaign) AS untargeted,
    COALESCE((SELECT r.day < c.start_day OR r.day > c.end_day FROM campaigns c
              WHERE c.campaign = r.campaign), FALSE) AS off_period,
    NOT EXISTS (SELECT 1 FROM coupons k WHERE k.coupon_upc = r.coupon_upc
                AND k.campaign = r.campaign) AS unknown_code
  FROM redemptions r)
WHERE untargeted OR off_period OR unknown_code
"""


# --- exposure, label and past behaviour of the cohort ---------------------------


def campaign_exposure(
    cohort: DataFrame,
    targets: DataFrame,
    obs: Sequence[int] = OBS_CAMPAIGNS,
    coupons_per_campaign: int = COUPONS_PER_CAMPAIGN,
) -> DataFrame:
    """Per cohort household: distinct `obs` campaigns received (any type) and coupons implied."""
    received = (
        targets.filter(F.col("campaign").isin(list(obs)))
        .join(cohort, "household_key", "left_semi")
        .groupBy("household_key")
        .agg(F.count_distinct("campaign").alias("_cmps"))
    )
    cmps = F.coalesce(F.col("_cmps"), F.lit(0)).cast("bigint")
    return cohort.join(received, "household_key", "left").select(
        "household_key",
        cmps.alias("cmps"),
        (cmps * F.lit(coupons_per_campaign)).cast("bigint").alias("cpns"),
    )


CAMPAIGN_EXPOSURE_SQL = f"""
SELECT c.household_key, COUNT(DISTINCT t.campaign) AS cmps, 16 * COUNT(DISTINCT t.campaign) AS cpns
FROM ({CAMPAIGN_COHORT_SQL}) c
LEFT JOIN campaign_targets t ON t.household_key = c.household_key AND t.campaign IN (8, 26, 30)
GROUP BY 1
"""


def redemption_label(
    cohort: DataFrame, redemptions: DataFrame, perf: Sequence[int] = PERF_CAMPAIGNS
) -> DataFrame:
    """redeem = 1 for cohort households with any redemption in a `perf` campaign, else 0."""
    redeemers = (
        redemptions.filter(F.col("campaign").isin(list(perf)))
        .select("household_key")
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    return cohort.join(redeemers, "household_key", "left").select(
        "household_key", flag(F.col("_r")).alias("redeem")
    )


REDEMPTION_LABEL_SQL = f"""
SELECT c.household_key,
  CAST(EXISTS (SELECT 1 FROM redemptions r WHERE r.household_key = c.household_key
               AND r.campaign IN (13, 16)) AS INTEGER) AS redeem
FROM ({CAMPAIGN_COHORT_SQL}) c
"""


def redemption_rates(
    cohort: DataFrame,
    targets: DataFrame,
    redemptions: DataFrame,
    obs: Sequence[int] = OBS_CAMPAIGNS,
    coupons_per_campaign: int = COUPONS_PER_CAMPAIGN,
) -> DataFrame:
    """Past redemption behaviour of each cohort household in the `obs` campaigns.

    cmps_rate: distinct redeemed campaigns / campaigns received * 100;
    rdms_rate: redemption rows / coupons received * 100. Not clamped, so a
    household redeeming untargeted campaigns can exceed 100.
    """
    exposure = campaign_exposure(cohort, targets, obs, coupons_per_campaign)
    past = (
        redemptions.filter(F.col("campaign").isin(list(obs)))
        .groupBy("household_key")
        .agg(F.count("*").alias("_rdms"), F.count_distinct("campaign").alias("_cmps_rdm"))
    )
    return exposure.join(past, "household_key", "left").select(
        "household_key",
        ratio(F.coalesce("_cmps_rdm", F.lit(0)), F.col("cmps"), 100.0).alias("cmps_rate"),
        ratio(F.coalesce("_rdms", F.lit(0)), F.col("cpns"), 100.0).alias("rdms_rate"),
    )


REDEMPTION_RATES_SQL = f"""
WITH e AS ({CAMPAIGN_EXPOSURE_SQL}),
p AS (SELECT household_key, COUNT(*) AS rdms, COUNT(DISTINCT campaign) AS cmps_rdm
      FROM redemptions WHERE campaign IN (8, 26, 30) GROUP BY 1)
SELECT e.household_key,
       CAST(COALESCE(p.cmps_rdm, 0) AS DOUBLE) / e.cmps * 100 AS cmps_rate,
       CAST(COALESCE(p.rdms, 0) AS DOUBLE) / e.cpns * 100 AS rdms_rate
FROM e LEFT JOIN p USING (household_key)
"""


# --- runners -----------------------------------------------------------------


def run_campaign_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_reach(Tables(spark, base_dir).campaign_targets)


def run_campaign_type_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_type_crosstab(Tables(spark, base_dir).campaign_targets)


def run_campaign_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_cohort(Tables(spark, base_dir).campaign_targets)


def run_cohort_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cohort_demographics(campaign_cohort(t.campaign_targets), t.demographics)


def run_cohort_redeemers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cohort_redeemers(campaign_cohort(t.campaign_targets), t.demographics, t.redemptions)


def run_coupon_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return coupon_usage(t.coupons, t.redemptions)


def run_unredeemed_coupons(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unredeemed_coupons(t.coupons, t.redemptions)


def run_campaign_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return campaign_audit(t.campaigns, t.campaign_targets, t.redemptions, t.basket_lines)


def run_campaign_window_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return campaign_window_spend(t.campaigns, t.campaign_targets, t.basket_lines, t.redemptions)


def run_redemption_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return redemption_anomalies(t.redemptions, t.campaigns, t.campaign_targets, t.coupons)


def run_campaign_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return campaign_exposure(campaign_cohort(t.campaign_targets), t.campaign_targets)


def run_redemption_label(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return redemption_label(campaign_cohort(t.campaign_targets), t.redemptions)


def run_redemption_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return redemption_rates(campaign_cohort(t.campaign_targets), t.campaign_targets, t.redemptions)


def run_campaign_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return campaign_uplift(t.campaigns, t.campaign_targets, t.basket_lines)


def run_coupon_product_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return coupon_product_reach(t.campaigns, t.campaign_targets, t.coupons, t.basket_lines)


# --- days between purchase and redemption -------------------------------------


def coupon_redemption_lag(
    campaigns: DataFrame, coupons: DataFrame, redemptions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per campaign: days from a household's first purchase of a coupon's
    products in the campaign's period to its redemption of that coupon.

    A positive lag means that the household bought before redeeming. Every
    redemption row counts; those without such a purchase are not matched.

    Lines are cut to the households, products and days of redeemed coupons
    before anything is grouped, and reduced to first days, so a household
    with very many lines never meets its redemptions line by line.
    """
    periods = broadcast_if_small(campaigns.select("campaign", "start_day", "end_day"))
    redeemed = redemptions.groupBy("household_key", "campaign", "coupon_upc", "day").agg(F.count("*").alias("n"))
    products = coupons.select("coupon_upc", "campaign", "product_id").distinct()
    wanted = (
        redeemed.select("household_key", "campaign", "coupon_upc")
        .distinct()
        .join(products, ["coupon_upc", "campaign"])
        .join(periods, "campaign")
    )
    bought = lines.select("household_key", "product_id", F.col("day").alias("bought")).distinct()
    first = (
        wanted.join(bought, ["household_key", "product_id"])
        .filter(F.col("bought").between(F.col("start_day"), F.col("end_day")))
        .groupBy("household_key", "campaign", "coupon_upc")
        .agg(F.min("bought").alias("first_day"))
    )
    lags = redeemed.join(first, ["household_key", "campaign", "coupon_upc"], "left").withColumn(
        "lag", F.col("day") - F.col("first_day")
    )
    # Equal lags collapse first, so the exact median works on at most one row per day of lag.
    counted = lags.groupBy("campaign", "lag").agg(F.sum("n").alias("n"))
    n = F.col("n")
    summed = counted.groupBy("campaign").agg(
        F.sum(n).alias("redemptions"),
        F.sum(F.when(F.col("lag").isNotNull(), n)).alias("matched"),
        F.sum(F.when(F.col("lag") > 0, n)).alias("bought_before"),
        F.sum(F.when(F.col("lag") == 0, n)).alias("same_day"),
        F.sum(F.when(F.col("lag") < 0, n)).alias("bought_after"),
        F.sum(F.col("lag") * n).alias("days"),
        F.expr("percentile(lag, 0.5, n)").alias("median_lag"),
    )
    counts = ("redemptions", "matched", "bought_before", "same_day", "bought_after")
    return (
        campaigns.select("campaign")
        .join(summed, "campaign", "left")
        .select(
            "campaign",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
            (F.col("days") / F.col("matched")).cast("double").alias("mean_lag"),
            F.col("median_lag").cast("double").alias("median_lag"),
        )
    )


COUPON_REDEMPTION_LAG_SQL = """
WITH lags AS (
  SELECT r.campaign, r.day - (
    SELECT min(l.day) FROM basket_lines l
    JOIN coupons k ON k.product_id = l.product_id
    JOIN campaigns c ON c.campaign = k.campaign
    WHERE l.household_key = r.household_key AND k.coupon_upc = r.coupon_upc
      AND k.campaign = r.campaign AND l.day BETWEEN c.start_day AND c.end_day) AS lag
  FROM redemptions r)
SELECT c.campaign, count(l.campaign) AS redemptions, count(l.lag) AS matched,
  count(*) FILTER (l.lag > 0) AS bought_before, count(*) FILTER (l.lag = 0) AS same_day,
  count(*) FILTER (l.lag < 0) AS bought_after,
  avg(l.lag) AS mean_lag, CAST(median(l.lag) AS DOUBLE) AS median_lag
FROM campaigns c LEFT JOIN lags l ON l.campaign = c.campaign
GROUP BY c.campaign
"""


def run_coupon_redemption_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return coupon_redemption_lag(t.campaigns, t.coupons, t.redemptions, t.basket_lines)
