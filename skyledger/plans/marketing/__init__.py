"""Queries on cross-channel ad spend and related assistant questions."""
