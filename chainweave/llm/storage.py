"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from chainweave.session import store

__all__ = ["store"]
