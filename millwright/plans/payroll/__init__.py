"""Payroll reports over the contract positions held in ``people.contracts``."""

__all__ = []
