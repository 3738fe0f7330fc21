"""Data marts for analysts: the area-by-year panel, the regional outlook, reports and extracts."""
