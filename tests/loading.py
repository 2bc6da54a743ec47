"""Shared helpers for ingestion tests: bucket and catalog setup, crash simulation and assertions."""

from probelake.operators.documents import with_fields
from probelake.plans.cataloging import build_catalog
from probelake.schema import LAKE_COLUMNS
from probelake.sources.archive import Bucket
from probelake.sources.catalog import Catalog
from tests.comparing import to_multiset, collect_rows
from tests.samples import make_dataframe, key_of, listed, write_files


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise SimulatedCrash


def collect_networks(lake) -> list[str]:
    """Return the sorted ASNs of all lake rows. Tests use the ASN to identify rows."""
    return sorted(
        row[0] or ""
        for row in collect_rows(lake.read().select("autonomous_system_number"))
    )


def write_and_catalog(spark, tmp_path, rows) -> Catalog:
    """Write raw_lines rows to the ``bucket`` directory and build a catalog of the files."""
    bucket = Bucket(spark, write_files(tmp_path / "bucket", rows))
    listing_df = make_dataframe(
        spark, "object_listing", [listed(key) for key in set(map(key_of, rows))]
    )
    build_catalog(listing_df, str(tmp_path / "catalog"), bucket_uri=bucket.uri)
    return Catalog(spark, tmp_path / "catalog")


def assert_index_equals_lake(index, lake, columns=LAKE_COLUMNS) -> None:
    """Assert that index documents match lake rows one-to-one on the given columns."""
    docs_df = with_fields(index.read(), columns)
    assert to_multiset(docs_df.select(*columns)) == to_multiset(
        lake.read().select(*columns)
    )
