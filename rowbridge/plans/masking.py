"""Copies of accounts and ledger whose identities are replaced by keyed tokens."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.session import run_dir
from rowbridge.sources.tables import load


def tokenizer(secret: str, kind: str):
    """A function giving each value of one kind its token: equal values equal tokens, nulls none.

    The digest is taken in a vectorised function because a built-in expression would show
    the secret in query plans and event logs.
    """
    key = f"{kind}:{secret}".encode()

    def token(value):
        return None if value is None else hmac.digest(key, value.encode(), "sha256").hex()

    def tokens(values: pd.Series) -> pd.Series:
        return values.map(token)

    return F.pandas_udf(tokens, "string")


def masked_ledger_copy(spark: SparkSession, data_dir: str, work_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write masked accounts and a masked ledger, and return the two joined by their tokens.

    Without ``secret`` a new one is drawn, so the tokens match no other copy.  Each account id is
    turned into a token once, however many entries name it.
    """
    secret = secret or secrets.token_hex(32)
    account, holder = tokenizer(secret, "account"), tokenizer(secret, "holder")
    work = work_dir or run_dir(spark, "masked")
    accounts, ledger = load(spark, data_dir, "accounts"), load(spark, data_dir, "ledger_entries")
    ids = accounts.select("account_id").union(ledger.select("account_id")).distinct()
    ids.select("account_id", account(F.col("account_id").cast("string")).alias("account_token")).write.parquet(f"{work}/tokens")
    tokens = spark.read.parquet(f"{work}/tokens")
    accounts.join(tokens, "account_id", "left").select("account_token", holder("holder_name").alias("holder_token"), "branch_id", "status", "opened_on").write.parquet(f"{work}/accounts")
    ledger.join(tokens, "account_id", "left").select("entry_id", "account_token", "branch_id", "amount", "entry_type", "posted_at", "reversal_of").write.parquet(f"{work}/ledger")
    holders = spark.read.parquet(f"{work}/accounts").select("account_token", "holder_token")
    return spark.read.parquet(f"{work}/ledger").join(holders, on="account_token", how="left").select(
        "entry_id", "account_token", "holder_token", "branch_id", "amount", "entry_type", "posted_at", "reversal_of")
