"""Composed models: Bronze, Silver and Gold layers, reports and audits."""
