"""Arithmetic checks on stored invoices and analysis of losses caused by incorrect totals."""
