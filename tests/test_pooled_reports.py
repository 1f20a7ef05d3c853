"""Reports of two made-up sites, saved as CSV and pooled."""

from __future__ import annotations

from concept_usage.plans.export import ExportSettings, export_report
from concept_usage.plans.pooled import pool_reports, read_site_reports
from tests.edge_tables import OBS, ORDERS, edge_tables
from tests.helpers import bag


def test_codes_with_separators_survive_the_file(spark, scratch):
    sites = {}
    for site, facts in {"a": (OBS, ORDERS), "b": (OBS[:1], ORDERS[:1])}.items():
        sites[site] = ExportSettings.resolve({"path": f"{scratch}/{site}"}, {})
        export_report(edge_tables(spark, *facts), sites[site], escape=True)
    got = {(r.mapping, r.event_type): (r.sites, r.n) for r in pool_reports(read_site_reports(spark, sites)).collect()}
    # concept 2, an answer at both sites, has one code that holds both ':' and ','
    assert got[(r"ICD\:10\,WHO:B50\:0\,x", "obs_value")] == (2, 3)
    # concept 1 was asked three times at one site and once at the other, and has three codes
    assert [got[(code, "obs_concept")] for code in ("beta:z", "CIEL:100", "CIEL:20")] == [(2, 4)] * 3
    # unmapped, unknown and NULL ids
    assert got[(None, "order")] == (2, 6)
    assert bag((kind, n) for (_, kind), (_, n) in got.items() if kind == "obs_concept") == bag(
        [("obs_concept", 4)] * 3 + [("obs_concept", 3)]
    )
