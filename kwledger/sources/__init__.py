"""Readers for the ledger's inputs: decoded workbook tables and XLSX files."""
