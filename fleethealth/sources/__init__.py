"""Readers: catalog exports, shipped alert-log lines and collector bundles."""
