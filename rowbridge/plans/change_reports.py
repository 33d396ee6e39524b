"""Reports over the change extract, the source table and the warehouse mirror.

These are the checks a team runs around the account upsert: which change is
latest per key, what will be updated or inserted, where keys occur, how the
target drifted from the source, and what the history of each account looks like.
Every "latest per key" is a grouped ``max`` over an ordering struct, combined
map-side, so a hot account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowbridge.functions.text import normalize_key
from rowbridge.functions.timeutil import cents, utc_instant
from rowbridge.operators import merge
from rowbridge.operators.windows import asof_join, next_in_key
from rowbridge.sources.tables import load

CHANGE_ORDER = ["changed_at", "change_id"]


def distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change extract with redelivered copies collapsed (copies share ``change_id``)."""
    changes = load(spark, data_dir, "account_updates")
    return changes.dropDuplicates(["change_id"])


def upsert_dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change per non-null account: greatest changed_at, then change_id."""
    changes = merge.reject_null_keys(load(spark, data_dir, "account_updates"), "account_id")
    latest = merge.latest_per_key(changes, "account_id", CHANGE_ORDER)
    return latest.select("account_id", "change_id", "account_no", "holder_name", "balance", "status",
                         "changed_at", "batch_no", "source_db")


UPSERT_DEDUPE_LATEST_SQL = """
SELECT account_id, change_id, account_no, holder_name, balance, status, changed_at, batch_no, source_db
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM account_updates WHERE account_id IS NOT NULL) WHERE rn = 1
"""


def upsert_classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept key: 'update' with the number of mirror rows it touches, or 'insert'."""
    keys = load(spark, data_dir, "account_updates").where(F.col("account_id").isNotNull()) \
        .select("account_id").distinct()
    mirror = load(spark, data_dir, "mirror_accounts")
    return merge.classify(keys, mirror, "account_id").select("account_id", "action", "target_rows")


UPSERT_CLASSIFY_CHANGES_SQL = """
WITH k AS (SELECT DISTINCT account_id FROM account_updates WHERE account_id IS NOT NULL),
     m AS (SELECT account_id, COUNT(*) AS n FROM mirror_accounts GROUP BY account_id)
SELECT k.account_id, CASE WHEN m.n IS NULL THEN 'insert' ELSE 'update' END AS action,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS target_rows
FROM k LEFT JOIN m ON m.account_id = k.account_id
"""


def upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirror after upserting only holder_name and balance of the latest change per key."""
    changes = merge.reject_null_keys(load(spark, data_dir, "account_updates"), "account_id")
    latest = merge.latest_per_key(changes, "account_id", CHANGE_ORDER)
    mirror = load(spark, data_dir, "mirror_accounts")
    return merge.upsert_frame(mirror, latest.select("account_id", "holder_name", "balance"), "account_id")


UPSERT_PARTIAL_COLUMNS_SQL = """
WITH l AS (
  SELECT account_id, holder_name, balance FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM account_updates WHERE account_id IS NOT NULL) WHERE rn = 1)
SELECT m.account_id, m.account_no, l.holder_name, l.balance, m.status, m.note, m.last_update
FROM mirror_accounts m JOIN l ON l.account_id = m.account_id
UNION ALL
SELECT m.* FROM mirror_accounts m WHERE m.account_id NOT IN (SELECT account_id FROM l)
UNION ALL
SELECT l.account_id, NULL, l.holder_name, l.balance, NULL, NULL, NULL FROM l
WHERE l.account_id NOT IN (SELECT account_id FROM mirror_accounts)
"""


def key_overlap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of account keys per combination of presence in source, target and feed."""
    def flags(name: str, bit: int) -> DataFrame:
        df = load(spark, data_dir, name).select("account_id").where(F.col("account_id").isNotNull())
        return df.distinct().withColumn("_rb_bit", F.lit(bit))

    tagged = flags("accounts", 1).unionByName(flags("mirror_accounts", 2)).unionByName(flags("account_updates", 4))
    per_key = tagged.groupBy("account_id").agg(F.bit_or("_rb_bit").alias("_rb_bits"))
    bits = F.col("_rb_bits")
    return per_key.groupBy(bits).agg(F.count(F.lit(1)).alias("n_keys")).select(
        ((bits.bitwiseAND(1)) > 0).alias("in_source"),
        ((bits.bitwiseAND(2)) > 0).alias("in_target"),
        ((bits.bitwiseAND(4)) > 0).alias("in_feed"),
        "n_keys",
    )


KEY_OVERLAP_SETS_SQL = """
WITH u AS (
  SELECT account_id, 1 AS src, 0 AS tgt, 0 AS feed FROM accounts WHERE account_id IS NOT NULL
  UNION ALL SELECT account_id, 0, 1, 0 FROM mirror_accounts WHERE account_id IS NOT NULL
  UNION ALL SELECT account_id, 0, 0, 1 FROM account_updates WHERE account_id IS NOT NULL
), k AS (SELECT account_id, MAX(src) = 1 AS in_source, MAX(tgt) = 1 AS in_target, MAX(feed) = 1 AS in_feed
         FROM u GROUP BY account_id)
SELECT in_source, in_target, in_feed, COUNT(*) AS n_keys FROM k GROUP BY 1, 2, 3
"""


def quarantine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct change with the first rule it breaks (``reason``), or NULL when good."""
    # Removed before the join, copies need no shuffle by account, and Spark can split a hot one.
    changes = load(spark, data_dir, "account_updates").dropDuplicates(["change_id"])
    known = load(spark, data_dir, "accounts").select("account_id", F.lit(True).alias("_rb_known"))
    joined = changes.join(known, on="account_id", how="left")
    status = F.col("status")
    reason = (F.when(F.col("account_id").isNull(), "null_key")
              .when(F.col("_rb_known").isNull(), "unknown_account")
              .when(status.isNull() | (status < 0) | (status > 4), "bad_status"))
    return joined.withColumn("reason", reason).drop("_rb_known")


def quarantine_bad_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Split distinct changes into a load set and a quarantine table with a reason.

    Both tables are written (as committed warehouse tables under ``work_dir``, by
    default a new folder in the shared checkpoint folder); the result reads them
    back: every change once, with its reason and whether it was quarantined.
    """
    from rowbridge.session import run_dir
    from rowbridge.sinks.filetable import FileTable

    work = work_dir or run_dir(spark, "quarantine")
    checked = quarantine_rules(spark, data_dir).cache()
    try:
        load_set = FileTable(f"{work}/load_set")
        quarantine = FileTable(f"{work}/quarantine")
        load_set.replace(spark, checked.where(F.col("reason").isNull()).drop("reason"))
        quarantine.replace(spark, checked.where(F.col("reason").isNotNull()))
    finally:
        checked.unpersist()
    good = load_set.read(spark).select("change_id", "account_id", F.lit(None).cast("string").alias("reason"),
                                      F.lit(False).alias("quarantined"))
    bad = quarantine.read(spark).select("change_id", "account_id", "reason", F.lit(True).alias("quarantined"))
    return good.unionByName(bad)


QUARANTINE_BAD_CHANGES_SQL = """
SELECT change_id, account_id,
       CASE WHEN account_id IS NULL THEN 'null_key'
            WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
            WHEN status IS NULL OR status < 0 OR status > 4 THEN 'bad_status' END AS reason,
       (account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts)
        OR status IS NULL OR status < 0 OR status > 4) AS quarantined
FROM (SELECT DISTINCT * FROM account_updates)
"""


def normalize_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change's normalised account_no and whether it equals the source's key."""
    changes = load(spark, data_dir, "account_updates").select("change_id", "account_id", "account_no").dropDuplicates(["change_id"])
    source = load(spark, data_dir, "accounts").select(
        "account_id", normalize_key(F.col("account_no")).alias("_rb_src_no"))
    joined = changes.join(source, on="account_id", how="left")
    norm = normalize_key(F.col("account_no"))
    matches = F.when(F.col("_rb_src_no").isNull(), F.lit(None).cast("boolean")).otherwise(norm == F.col("_rb_src_no"))
    return joined.select("change_id", "account_id", norm.alias("account_no_norm"), matches.alias("matches_source"))


NORMALIZE_ACCOUNT_KEYS_SQL = """
WITH c AS (SELECT DISTINCT change_id, account_id, account_no FROM account_updates)
SELECT c.change_id, c.account_id,
       UPPER(TRIM(c.account_no, E' \\t\\n\\r\\f\\v')) AS account_no_norm,
       CASE WHEN a.account_id IS NULL THEN NULL
            ELSE UPPER(TRIM(c.account_no, E' \\t\\n\\r\\f\\v')) = UPPER(TRIM(a.account_no, E' \\t\\n\\r\\f\\v')) END
         AS matches_source
FROM c LEFT JOIN accounts a ON a.account_id = c.account_id
"""


def scd2_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A type-2 history: one version per distinct change, valid until the account's next change."""
    # Redelivered copies share change_id and changed_at, so they are dropped inside the window.
    versions = load(spark, data_dir, "account_updates").where(F.col("account_id").isNotNull()).select(
        "change_id", "account_id", "holder_name", "balance", "status", "changed_at")
    nxt = next_in_key(versions, "account_id", "changed_at", "change_id", next_name="valid_to", drop_copies=True)
    return nxt.select("change_id", "account_id", "holder_name", "balance", "status",
                      F.col("changed_at").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


SCD2_ACCOUNT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT change_id, account_id, holder_name, balance, status, changed_at
           FROM account_updates WHERE account_id IS NOT NULL)
SELECT change_id, account_id, holder_name, balance, status, changed_at AS valid_from,
       LEAD(changed_at) OVER w AS valid_to,
       LEAD(changed_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY account_id ORDER BY changed_at, change_id)
"""


def point_in_time_accounts(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Each account's attributes from its latest change committed at or before ``as_of`` (UTC)."""
    changes = load(spark, data_dir, "account_updates").where(
        F.col("account_id").isNotNull() & (F.col("changed_at") <= utc_instant(as_of)))
    latest = merge.latest_per_key(
        changes.select("account_id", "change_id", "holder_name", "balance", "status", "changed_at"),
        "account_id", CHANGE_ORDER)
    return latest


POINT_IN_TIME_ACCOUNTS_SQL = """
SELECT account_id, change_id, holder_name, balance, status, changed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM account_updates
  WHERE account_id IS NOT NULL AND changed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1
"""


def ledger_asof_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger entry with the account status in force when it was posted (as-of join)."""
    ledger = load(spark, data_dir, "ledger_entries").select("entry_id", "account_id", "posted_at")
    # Copies do not change which change is latest, so none are removed first.
    changes = load(spark, data_dir, "account_updates").select("account_id", "changed_at", "change_id", "status")
    joined = asof_join(ledger, changes, "account_id", "posted_at", "changed_at", ["change_id"],
                       ["change_id", "status"])
    return joined.select("entry_id", "account_id", "change_id", F.col("status").alias("status_asof"))


LEDGER_ASOF_ACCOUNT_STATUS_SQL = """
WITH c AS (SELECT DISTINCT account_id, changed_at, change_id, status FROM account_updates
           WHERE account_id IS NOT NULL),
m AS (
  SELECT l.entry_id, c.change_id, c.status,
         ROW_NUMBER() OVER (PARTITION BY l.entry_id ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
  FROM ledger_entries l JOIN c ON c.account_id = l.account_id AND c.changed_at <= l.posted_at)
SELECT l.entry_id, l.account_id, m.change_id, m.status AS status_asof
FROM ledger_entries l LEFT JOIN m ON m.entry_id = l.entry_id AND m.rn = 1
"""


def reconcile_source_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key compared between source accounts and mirror rows: missing, extra, changed or equal.

    Mirror rows stream through a left join against the source (one row per key),
    and source keys the mirror lacks come from an anti join against the mirror's
    de-duplicated keys, so a key the mirror repeats many times is never buffered.
    """
    source = load(spark, data_dir, "accounts").select(
        "account_id", F.rtrim("account_no").alias("s_no"), F.col("holder_name").alias("s_name"),
        F.col("balance").alias("s_bal"), F.col("status").alias("s_status"), F.lit(True).alias("_rb_s"))
    target = load(spark, data_dir, "mirror_accounts").select(
        "account_id", F.rtrim("account_no").alias("t_no"), F.col("holder_name").alias("t_name"),
        F.col("balance").alias("t_bal"), F.col("status").alias("t_status"), "note")
    joined = target.join(source, on="account_id", how="left")
    same = (F.col("s_no").eqNullSafe(F.col("t_no")) & F.col("s_name").eqNullSafe(F.col("t_name"))
            & F.col("s_bal").eqNullSafe(F.col("t_bal")) & F.col("s_status").eqNullSafe(F.col("t_status")))
    diff = (F.when(F.col("_rb_s").isNull(), "extra_in_target")
            .when(same, "equal").otherwise("changed"))
    present = joined.select("account_id", diff.alias("diff"), F.col("note").alias("mirror_note"))
    missing = (source.select("account_id")
               .join(target.select("account_id").distinct(), on="account_id", how="left_anti")
               .select("account_id", F.lit("missing_in_target").alias("diff"),
                       F.lit(None).cast("string").alias("mirror_note")))
    return present.unionByName(missing)


RECONCILE_SOURCE_TARGET_ROWS_SQL = """
SELECT COALESCE(a.account_id, m.account_id) AS account_id,
       CASE WHEN m.account_id IS NULL THEN 'missing_in_target'
            WHEN a.account_id IS NULL THEN 'extra_in_target'
            WHEN RTRIM(a.account_no) IS NOT DISTINCT FROM RTRIM(m.account_no)
             AND a.holder_name IS NOT DISTINCT FROM m.holder_name
             AND a.balance IS NOT DISTINCT FROM m.balance
             AND a.status IS NOT DISTINCT FROM m.status THEN 'equal'
            ELSE 'changed' END AS diff,
       m.note AS mirror_note
FROM accounts a FULL OUTER JOIN mirror_accounts m ON m.account_id = a.account_id
"""


def reconcile_bucket_checksums(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Row counts and balance sums per key bucket on both sides, and whether they agree."""
    def side(name: str, prefix: str) -> DataFrame:
        df = load(spark, data_dir, name)
        return df.groupBy(F.pmod(F.col("account_id"), F.lit(buckets)).cast("int").alias("bucket")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.coalesce(F.sum(cents(F.col("balance"))), F.lit(0)).cast("long").alias(f"{prefix}_cents"))

    joined = side("accounts", "source").join(side("mirror_accounts", "target"), on="bucket", how="full_outer")
    zero = F.lit(0).cast("long")
    out = joined.select(
        "bucket",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("source_rows", "source_cents", "target_rows", "target_cents")])
    return out.withColumn("in_sync", (F.col("source_rows") == F.col("target_rows"))
                          & (F.col("source_cents") == F.col("target_cents")))


RECONCILE_BUCKET_CHECKSUMS_SQL = """
WITH s AS (SELECT CAST(account_id % 64 AS INTEGER) AS bucket, COUNT(*) AS n,
                  CAST(COALESCE(SUM(balance * 100), 0) AS BIGINT) AS c FROM accounts GROUP BY 1),
     t AS (SELECT CAST(account_id % 64 AS INTEGER) AS bucket, COUNT(*) AS n,
                  CAST(COALESCE(SUM(balance * 100), 0) AS BIGINT) AS c FROM mirror_accounts GROUP BY 1)
SELECT COALESCE(s.bucket, t.bucket) AS bucket,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS source_rows, CAST(COALESCE(s.c, 0) AS BIGINT) AS source_cents,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS target_rows, CAST(COALESCE(t.c, 0) AS BIGINT) AS target_cents,
       COALESCE(s.n, 0) = COALESCE(t.n, 0) AND COALESCE(s.c, 0) = COALESCE(t.c, 0) AS in_sync
FROM s FULL OUTER JOIN t ON s.bucket = t.bucket
"""


def reconcile_ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's stored balance against the sum of its ledger entries."""
    totals = load(spark, data_dir, "ledger_entries").groupBy("account_id").agg(
        F.sum("amount").cast("decimal(24,2)").alias("ledger_total"))
    accounts = load(spark, data_dir, "accounts").select("account_id", "balance")
    joined = accounts.join(totals, on="account_id", how="left")
    total = F.coalesce(F.col("ledger_total"), F.lit(0).cast("decimal(24,2)")).cast("decimal(24,2)")
    diff = (F.col("balance") - total).cast("decimal(25,2)")
    return joined.select("account_id", "balance", total.alias("ledger_total"), diff.alias("difference"),
                         (diff == 0).alias("matches"))


RECONCILE_LEDGER_BALANCES_SQL = """
WITH t AS (SELECT account_id, SUM(amount) AS s FROM ledger_entries GROUP BY account_id)
SELECT a.account_id, a.balance, CAST(COALESCE(t.s, 0) AS DECIMAL(24,2)) AS ledger_total,
       CAST(a.balance - COALESCE(t.s, 0) AS DECIMAL(25,2)) AS difference,
       a.balance - COALESCE(t.s, 0) = 0 AS matches
FROM accounts a LEFT JOIN t ON t.account_id = a.account_id
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated in the upsert target or the change extract, with row and distinct-row counts."""
    def report(name: str) -> DataFrame:
        df = load(spark, data_dir, name).where(F.col("account_id").isNotNull())
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rb_n"))
        return (per_row.groupBy("account_id")
                .agg(F.sum("_rb_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(name).alias("table_name"), "account_id", "n_rows", "n_distinct"))

    return report("mirror_accounts").unionByName(report("account_updates"))


DUPLICATE_KEY_REPORT_SQL = """
SELECT 'mirror_accounts' AS table_name, account_id, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM mirror_accounts m2 WHERE m2.account_id = m.account_id)) AS n_distinct
FROM mirror_accounts m WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'account_updates', account_id, COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM account_updates u2 WHERE u2.account_id = u.account_id))
FROM account_updates u WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
"""


def change_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction batch: rows, redelivered copies, rows without a key, distinct keys,
    and rows committed before the latest change of any earlier batch (late arrivals).

    Batch summaries are one row per batch, so the running maximum over earlier
    batches is a window over that small table, joined back to the rows.
    """
    changes = load(spark, data_dir, "account_updates")
    per_batch = changes.groupBy("batch_no").agg(F.max("changed_at").alias("_rb_max"))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select("batch_no", F.max("_rb_max").over(earlier).alias("_rb_prior_max"))
    marked = changes.join(prior, on="batch_no", how="left")
    late = F.col("_rb_prior_max").isNotNull() & (F.col("changed_at") < F.col("_rb_prior_max"))
    return marked.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.countDistinct("change_id")).alias("n_copies"),
        F.sum(F.col("account_id").isNull().cast("long")).alias("n_null_keys"),
        F.countDistinct("account_id").alias("n_keys"),
        F.sum(late.cast("long")).alias("n_late"),
    )


CHANGE_BATCH_QUALITY_SQL = """
WITH b AS (SELECT batch_no, MAX(changed_at) AS m FROM account_updates GROUP BY batch_no),
p AS (SELECT batch_no, MAX(m) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM b)
SELECT u.batch_no, COUNT(*) AS n_rows, COUNT(*) - COUNT(DISTINCT change_id) AS n_copies,
       SUM(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END) AS n_null_keys,
       COUNT(DISTINCT account_id) AS n_keys,
       SUM(CASE WHEN p.pm IS NOT NULL AND u.changed_at < p.pm THEN 1 ELSE 0 END) AS n_late
FROM account_updates u JOIN p ON p.batch_no = u.batch_no GROUP BY u.batch_no
"""


def mirror_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows whose source account changed after the row was last loaded.

    ``lag_seconds`` is how far the load trails the source change, in whole
    seconds; the report sizes and orders the next refresh.  Mirror rows stream
    through a join against the source's one row per key.
    """
    from rowbridge.functions.timeutil import whole_seconds_between

    mirror = load(spark, data_dir, "mirror_accounts").select("account_id", "last_update")
    source = load(spark, data_dir, "accounts").select("account_id", F.col("updated_at").alias("source_updated_at"))
    joined = mirror.join(source, on="account_id", how="inner").where(
        F.col("source_updated_at") > F.col("last_update"))
    return joined.select("account_id", "last_update", "source_updated_at",
                         whole_seconds_between(F.col("last_update"), F.col("source_updated_at")).alias("lag_seconds"))


MIRROR_STALENESS_SQL = """
SELECT m.account_id, m.last_update, a.updated_at AS source_updated_at,
       CAST(FLOOR((epoch_us(a.updated_at) - epoch_us(m.last_update)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM mirror_accounts m JOIN accounts a ON a.account_id = m.account_id
WHERE a.updated_at > m.last_update
"""
