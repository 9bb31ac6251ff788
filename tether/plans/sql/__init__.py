"""DuckDB SQL stating what some jobs return, over views app_user, user_practice
and vendor_page.  Used by the tests to check the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def vendor_records_sql() -> str:
    return (_HERE / "vendor_records.sql").read_text()


# Streaming jobs end with the same result as these batch jobs; so does a run without faults that sets faults aside.
SAME_AS = {
    "reconcile_with_quarantine": "reconcile_vendor_users",
}


def stated_results() -> dict[str, str]:
    """Job name -> SQL; each file's {vendor_records} placeholder is the typed
    vendor records query."""
    vr = vendor_records_sql()
    out = {}
    for f in sorted(_HERE.glob("*.sql")):
        if f.stem == "vendor_records":
            continue
        out[f.stem] = f.read_text().replace("{vendor_records}", f"({vr})")
    for stream, batch in SAME_AS.items():
        out[stream] = out[batch]
    return out
