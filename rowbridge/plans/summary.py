"""Per-account ledger summary kept up to date by upsert.

The summary table holds, per account, the number of ledger entries and their sum
in integer cents.  A refresh job registers the ledger, accounts and branches as
views, aggregates the accounts of one region in SQL, and upserts the result by
``account_id``: accounts in the region get fresh figures, other rows stay.
"""

from __future__ import annotations

from rowbridge.spec import JobSpec, ReaderSpec, TransformSpec, WriterSpec

# Cents are summed as exact decimals and cast once, so no float rounding enters.
REGION_SUMMARY_SQL = """
SELECT l.account_id,
       COUNT(*) AS n_entries,
       CAST(SUM(l.amount * 100) AS BIGINT) AS cents
FROM ledger_entries l
JOIN accounts a ON a.account_id = l.account_id
JOIN branches b ON b.branch_id = a.branch_id
WHERE b.region = '{region}'
GROUP BY l.account_id
"""

# Summary of all accounts over entries posted before a cutoff instant.
SUMMARY_BEFORE_SQL = """
SELECT account_id,
       COUNT(*) AS n_entries,
       CAST(SUM(amount * 100) AS BIGINT) AS cents
FROM ledger_entries
WHERE posted_at < TIMESTAMP '{cutoff}'
GROUP BY account_id
"""


def _parquet_reader(path: str, name: str) -> ReaderSpec:
    return ReaderSpec(path=path, name=name, format="parquet")


def region_refresh_job(ledger: str, accounts: str, branches: str, target: dict[str, str], region: str) -> JobSpec:
    """Refresh the summary at ``target`` with the accounts of ``region`` (upsert by account_id)."""
    return JobSpec(
        readers=[_parquet_reader(ledger, "ledger_entries"), _parquet_reader(accounts, "accounts"),
                 _parquet_reader(branches, "branches")],
        transform=TransformSpec(sql=REGION_SUMMARY_SQL.format(region=region.replace("'", "''")), explain=False),
        writer=WriterSpec(**target, save_mode="update", update_unique_key="account_id"),
    )


def summary_before_job(ledger: str, target: dict[str, str], cutoff_utc: str) -> JobSpec:
    """Build the summary at ``target`` from entries posted before ``cutoff_utc`` (ISO, UTC)."""
    return JobSpec(
        readers=[_parquet_reader(ledger, "ledger_entries")],
        transform=TransformSpec(sql=SUMMARY_BEFORE_SQL.format(cutoff=cutoff_utc), explain=False),
        writer=WriterSpec(**target, save_mode="overwrite"),
    )
