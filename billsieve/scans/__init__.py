"""Scan processing: image sampling, input file cataloguing, OCR, and field extraction from OCR text."""
