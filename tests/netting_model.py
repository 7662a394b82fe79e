"""A plain sequential model of netting, one request at a time, as the stored
procedure does it; the Spark plans are checked against it."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq


def load(folder: str) -> dict[str, list[dict]]:
    names = ["customers", "suppliers", "ar_invoices", "ap_invoices", "ar_payments", "ap_payments",
             "netting_requests"]
    return {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names}


def key(s):
    return None if s is None else s.rstrip(" ").upper()


def simulate(t: dict, run_date):
    sides = {}
    for side, partners, invoices, payments, pid in (
        ("AR", "customers", "ar_invoices", "ar_payments", "customer_id"),
        ("AP", "suppliers", "ap_invoices", "ap_payments", "supplier_id"),
    ):
        live_partners = {p[pid] for p in t[partners] if not p["is_deleted"]}
        paid = defaultdict(Decimal)
        seen = set()
        for p in t[payments]:
            if p["is_deleted"] or p["payment_id"] in seen:
                continue
            seen.add(p["payment_id"])
            paid[p["invoice_id"]] += p["amount_paid"]
        remaining, by_partner = {}, defaultdict(list)
        for i in t[invoices]:
            if i["is_deleted"] or i[pid] not in live_partners:
                continue
            remaining[i["invoice_id"]] = i["total_amount"] - paid[i["invoice_id"]]
            by_partner[i[pid]].append(i)
        for lst in by_partner.values():
            lst.sort(key=lambda i: (i["invoice_date"], i["invoice_id"]))
        sides[side] = (remaining, by_partner)
    cust = {key(c["customer_code"]): c for c in t["customers"] if not c["is_deleted"]}
    supp = {key(s["supplier_code"]): s for s in t["suppliers"] if not s["is_deleted"]}
    outcomes, allocations = {}, []
    for r in sorted(t["netting_requests"], key=lambda r: r["request_id"]):
        c, s = cust.get(key(r["customer_code"])), supp.get(key(r["supplier_code"]))
        if c is None or s is None:
            outcomes[r["request_id"]] = ("PARTNER_NOT_FOUND", None, None)
            continue
        if c["tax_code"] is None or s["tax_code"] is None or key(c["tax_code"]) != key(s["tax_code"]):
            outcomes[r["request_id"]] = ("TAX_CODE_MISMATCH", None, None)
            continue
        opens = {}
        for side, partner in (("AR", c["customer_id"]), ("AP", s["supplier_id"])):
            remaining, by_partner = sides[side]
            opens[side] = sum((remaining[i["invoice_id"]] for i in by_partner[partner]
                               if remaining[i["invoice_id"]] > 0), Decimal(0))
        amount = min(opens["AR"], opens["AP"])
        if amount == 0:
            outcomes[r["request_id"]] = ("NOTHING_TO_NET", amount, None)
            continue
        date = r["netting_date"] or run_date
        ref = f"NETTING-{r['customer_code']}-{r['supplier_code']}-{date:%Y%m%d}"[:100]
        outcomes[r["request_id"]] = ("NETTED", amount, ref)
        for side, partner in (("AR", c["customer_id"]), ("AP", s["supplier_id"])):
            remaining, by_partner = sides[side]
            before = Decimal(0)
            for i in by_partner[partner]:
                rem = remaining[i["invoice_id"]]
                if rem <= 0:
                    continue
                give = min(rem, amount - before)
                if give <= 0:
                    break
                allocations.append((side, r["request_id"], i["invoice_id"], partner, rem, before, give))
                remaining[i["invoice_id"]] = rem - give
                before += rem
    return outcomes, allocations
