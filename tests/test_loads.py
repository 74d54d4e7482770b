"""End-to-end load tests: a manually verified export, reruns, failures and incremental changes."""

import json

import pytest

from tests.support import assert_same_rows, collect_sorted
from tillhouse import schema
from tillhouse.plans import staged
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, STAR_TABLES
from tillhouse.quality.constraints import check_orphans
from tillhouse.sources.data_folder import STAGED_SALES, DataFolder
from tillhouse.star import dimensions
from tillhouse.star.cleaning import QUARANTINE, clean_lines

# Synthetic export with every fee and adjustment type, both route overlaps, a dropped and a rejected line.
EXPORT_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1, red mug ,6,12/3/2010 4:59,2.55,17850.0,Tessmark
1001,A1,RED MUG,2,12/3/2010 5:00,2.55,17850.0,Tessmark
1001,A1,RED MUG,2,12/3/2010 5:00,2.55,17850.0,Tessmark
C1002, A1 ,blue mug,-1,12/2/2010 11:59,2.55,17850.0,Valdérie
1003,A2,"café, 7"" tray",3,12/4/2010 12:00,1.005,, Valdérie
1003,POST,postage,1,12/4/2010 12:00,18.00,,Valdérie
1004,D,discount,2,12/6/2010 17:59,5.00,12583,Albrenia
C1005,D,discount,-1,12/6/2010 18:00,-7.50,12583,Albrenia
1006,S,samples,1,2010-12-06 09:00:00,3.00,12583,Albrenia
1006,m,manual,1,2010-12-06 09:00:00,0,12583,Albrenia
A1007,B,adjust bad debt,1,12/6/2010 10:00,100.00,,Tessmark
A1008,B,adjust bad debt,1,12/6/2010 10:00,-100.00,,Tessmark
1009,A3,,-5,12/6/2010 10:00,0,,Tessmark
1010,A1,damaged and lost,-2,12/6/2010 10:00,0,,Tessmark
1011,A1,lost then found,1,12/6/2010 10:00,0,,Tessmark
1012,A1,found,4,12/6/2010 10:00,0,,Tessmark
1013,A1,destroyed,-3,12/6/2010 10:00,0,,Tessmark
1014,A1,checked,1,12/6/2010 10:00,0,,Tessmark
1015,A2,a tray,1,12/6/2010 10:00,-1.25,12583,Albrenia
1016,A4,pads,1,12/6/2010 10:00,0.001,12583,Albrenia
1017,d,lower d,1,12/6/2010 10:00,4.00,12583,Albrenia
1018,A9,never loaded,1,soon,4.00,5,Nowhere
"""


def collect_tables(release, tables=STAR_TABLES) -> dict:
    return {table: collect_sorted(release.read(table)) for table in tables}


def test_append_staged_is_idempotent(spark, small, tmp_path):
    folder = DataFolder(spark, small)
    store = folder.restore(str(tmp_path), STAR_TABLES)
    staged_df = folder.read(STAGED_SALES)
    first_run = staged.append_staged(store, FACT_SALES, staged_df)
    second_run = staged.append_staged(store, FACT_SALES, staged_df)
    loaded_rows = collect_sorted(first_run.loaded)
    assert (
        loaded_rows
        and len(loaded_rows) + first_run.quarantined.count() == staged_df.count()
    )
    assert (
        second_run.loaded.isEmpty()
        and second_run.release.folders == first_run.release.folders
    )
    expected = collect_sorted(folder.read(FACT_SALES)) + loaded_rows
    assert_same_rows(second_run.release.read(FACT_SALES).collect(), expected)
