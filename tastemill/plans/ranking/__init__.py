"""Ranking upstream candidates into final recommendation lists."""
