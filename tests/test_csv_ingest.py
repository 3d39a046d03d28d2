"""CSV export parsing: quoting, Latin-1 text, null tokens, dates and file rejection."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.schema import CSV_HEADER_LINE
from orderlens.sources import csv_export

# Made-up export lines for the test: a quoted name with a comma and doubled quotes,
# a Latin-1 accented letter (0xE9), a trailing no-break space, a leading tab, padded
# and unpadded dates, a postal code with a leading zero, an empty sales field and NA.
GOOD = [
    CSV_HEADER_LINE,
    '1,O-1,1/3/2014,01/07/2014,Ground,C-1,Ren\xe9 Dupr\xe9,Consumer,Norland,Amberport,Ashhaven,01234,East,P-1,'
    'Furniture,Chairs,"Chair, ""Deluxe"" model",10.5,2,0.1,1.25',
    '2,O-1,01/03/2014,1/8/2014,Ground,C-1,\tAnn Example,Consumer\xa0,Norland,Amberport,Ashhaven,00077,East,P-2,'
    'Furniture,Tables,Table,,1,NA,-2.5\r',
    "",
]
BAD_DATE = [CSV_HEADER_LINE, "3,O-2,13/45/2014,1/8/2014,Ground,C-2,Bo,Consumer,N,C,S,11111,West,P-3,F,T,X,1,1,0,0"]
REPEATED_HEADER = [CSV_HEADER_LINE, "4,O-3,2/2/2014,2/3/2014,Ground,C-3,Cy,Consumer,N,C,S,22222,West,P-4,F,T,X,1,1,0,0",
                   CSV_HEADER_LINE]


@pytest.fixture(scope="module")
def export(spark):
    rows = []
    for name, lines in [("good.csv", GOOD), ("bad.csv", BAD_DATE), ("header.csv", REPEATED_HEADER)]:
        rows += [(name, i + 1, line.encode("latin-1")) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def test_parses_accepted_file(export):
    got = sorted(csv_export.extract_lines(export).collect(), key=lambda r: r.row_id)
    assert len(got) == 2
    a, b = got
    assert a.product_name == 'Chair, "Deluxe" model'
    assert a.customer_name == "Ren\xe9 Dupr\xe9"
    assert a.order_date == dt.date(2014, 1, 3) and a.ship_date == dt.date(2014, 1, 7)
    assert a.postal_code == "01234" and a.sales == 10.5 and a.quantity == 2 and a.profit == 1.25
    assert b.order_date == dt.date(2014, 1, 3)
    assert b.customer_name == "Ann Example" and b.segment == "Consumer"
    assert b.sales is None and b.discount is None and b.profit == -2.5 and b.postal_code == "00077"


def test_raw_form_keeps_white_space(export):
    got = {r.row_id: r for r in csv_export.extract_lines(export, trim_text=False).collect()}
    assert got[2].customer_name == "\tAnn Example" and got[2].segment == "Consumer\xa0"


def test_rejects_whole_files(export):
    rejects = {r.file_name: (r.first_bad_line, r.reason) for r in
               csv_export.rejected_files(csv_export.parsed_lines(export)).collect()}
    assert rejects == {"bad.csv": (2, "bad_date"), "header.csv": (3, "repeated_header")}


@pytest.mark.parametrize("value,ok", [("2/30/2021", False), ("2021-03-01", False), ("12/31/2021", True),
                                      ("02/28/2021", True), ("", True), ("NA", True)])
def test_date_validation(spark, value, ok):
    line = f"5,O,{value},1/1/2021,G,C,N,S,Co,Ci,St,1,R,P,Ca,Su,Pr,1,1,0,0"
    df = spark.createDataFrame([("f.csv", 1, CSV_HEADER_LINE.encode()), ("f.csv", 2, line.encode())],
                               "file_name string, line_no bigint, line binary")
    assert (csv_export.rejected_files(csv_export.parsed_lines(df)).count() == 0) is ok
