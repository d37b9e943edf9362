"""Intermediate tables in the storage that all machines of a cluster share."""

from ledgerlens.operators.materialize import new_folder, stored

__all__ = ["new_folder", "stored"]
