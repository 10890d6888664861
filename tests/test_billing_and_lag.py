"""Contract billing and fetch lag against plain sums over their input rows."""

from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import scale_folders
from pagewise.plans import snapshot
from pagewise.sinks.tables import scratch_path
from pagewise.sources.landing import read_table


@pytest.mark.parametrize("root", scale_folders())
def test_contract_billing(spark, root):
    contracts = {r["id"]: r["amount"] for r in snapshot.typed_contracts(spark, root).collect()}
    invoices = defaultdict(list)
    for r in snapshot.typed_invoices(spark, root).where("contract_id IS NOT NULL").collect():
        invoices[r["contract_id"]].append((r["amount"] or Decimal(0), r["paid"]))
    want = set()
    for c in contracts.keys() | invoices.keys():
        total, amount = sum((a for a, _ in invoices[c]), Decimal(0)), contracts.get(c)
        want.add((c, c in contracts, amount, len(invoices[c]), total, sum((a for a, p in invoices[c] if p), Decimal(0)),
                  None if amount is None else amount - total))
    got = [tuple(r) for r in snapshot.contract_billing(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want
