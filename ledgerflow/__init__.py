"""ledgerflow: receivables and payables ledger analytics on Spark DataFrames.

The package works on a ledger of six tables (customers, suppliers, sales and
purchase invoices, receipts and disbursements) and offers:

* aging of open balances, live or as they stood on a past date
  (:mod:`ledgerflow.operators.aging`);
* netting of companies that are both customer and supplier, oldest invoice
  first (:mod:`ledgerflow.operators.netting`);
* validation and loading of raw invoice submissions
  (:mod:`ledgerflow.operators.intake`);
* overdue reminders and due-soon digests (:mod:`ledgerflow.operators.notices`);
* integrity checks and reports (:mod:`ledgerflow.operators.quality`,
  :mod:`ledgerflow.operators.reports`);
* streaming versions of intake, aging, netting and invoice updates
  (:mod:`ledgerflow.streaming`).

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work runs on executors; money stays in exact decimals.
"""

from ledgerflow.model import AP, AR, Ledger, Side, empty_ledger

__all__ = ["AP", "AR", "Ledger", "Side", "empty_ledger"]
