"""Relational operators over the ledger, each a pure ``DataFrame -> DataFrame`` function."""
