"""Intermediate tables that several later steps read, kept where every executor can read them."""

from __future__ import annotations

from playlens.session import saved

__all__ = ["saved"]
