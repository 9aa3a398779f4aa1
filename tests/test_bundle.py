"""Collector-file jobs against a sequential Python reading of the same rules."""

import pytest
from fleethealth.operators import findings
from fleethealth.sources.bundle import bundle_catalog


SITE = "site01/20260105_healthcheck_19C"


def made_up_files(spark, files):
    """Bundle files with the given text, made up for the test."""
    return spark.createDataFrame([(p, t, len(t.encode()), None) for p, t in files.items()],
                                 "file_path string, content string, byte_size long, modified_at timestamp_ntz")


def test_finding_sections_and_lookup(spark):
    own = ("# Findings\n> **NOTE: log\\_switch**\n> Switches are even.\n\n"
           "TIP: FS_UTIL\n**Clean /u01**\n\nTIP: fs_util\nGrow /u01\n")
    template = "IMPORTANT: summary\nNothing stands out.\n"
    files = made_up_files(spark, {f"{SITE}/findings.md": own, f"{SITE}/DB01/FS.txt": "x",
                                  "site02/20260105_healthcheck_19C/DB02/FS.txt": "x",
                                  "templates/findings_template.md": template})
    found = findings.finding_sections(files)
    assert {(r.source, r.key, r.type, r.content) for r in found.collect()} == {
        ("snapshot", "log_switch", "note", "Switches are even."), ("snapshot", "fs_util", "tip", "Grow /u01"),
        ("template", "summary", "important", "Nothing stands out.")}
    got = {(r.site, r.key): (r.type, r.content, r.shown)
           for r in findings.finding_lookup(files, found, bundle_catalog(files)).collect()}
    assert len(got) == 30
    assert got["site01", "fs_util"] == ("tip", "Grow /u01", True)
    assert got["site01", "summary"] == ("note", "*(No findings recorded)*", False)
    assert got["site02", "summary"] == ("important", "Nothing stands out.", True)
