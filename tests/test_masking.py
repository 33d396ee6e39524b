"""Masked copies join as the originals do and name nobody."""

import os

from rowbridge.plans.masking import masked_ledger_copy
from rowbridge.sources.tables import load


def test_tokens_stand_for_identities(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = {r.entry_id: r for r in masked_ledger_copy(spark, data_dir, secret="s1").collect()}
    again = {r.entry_id: r for r in masked_ledger_copy(spark, data_dir, secret="s1").collect()}
    other = {r.entry_id: r for r in masked_ledger_copy(spark, data_dir, secret="s2").collect()}
    assert rows == again
    ledger = load(spark, data_dir, "ledger_entries").collect()
    holders = {r.account_id: r.holder_name for r in load(spark, data_dir, "accounts").collect()}
    assert len(rows) == len(ledger)
    pairs = {(e.account_id, rows[e.entry_id].account_token) for e in ledger}
    assert len(pairs) == len({a for a, _ in pairs}) == len({t for _, t in pairs})
    names = {(holders.get(e.account_id), rows[e.entry_id].holder_token) for e in ledger}
    assert len(names) == len({n for n, _ in names}) == len({t for _, t in names})
    assert all((n is None) == (t is None) for n, t in names)
    assert not {r.account_token for r in rows.values()} & {r.account_token for r in other.values()}
