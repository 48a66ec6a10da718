"""Ingest raw feeds (team directory, game log, box scores, profiles) into league tables."""
