"""The ledger: a star schema of vendors, customers, invoices and line items."""
