"""Operational monitoring: load health, data audits and source profiles."""
