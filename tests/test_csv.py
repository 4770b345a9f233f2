"""CSV exports: exact text, compressed forms, type inference, landing rules."""

import gzip
import os
import zipfile

import pytest
from pyspark.sql import types as T
from lakemart.sources.store import TableStore

# Made-up export rows with the awkward cases: quoted comma, doubled quote,
# CR / LF / CRLF inside quotes, a backslash before a closing quote, spaces,
# an empty field and emoji.
CSV_TEXT = (
    'id,msg,score\n'
    '1,"a, b",5\n'
    '2,"say ""hi""",4\n'
    '3,"line\nbreak\r\nand\rcr",3\n'
    '4,"back\\\\",\n'
    '5,"  spaced  ",1\n'
    '6,"ótimo 👍",NA\n'
)
EXPECTED = [("1", "a, b", "5"), ("2", 'say "hi"', "4"), ("3", "line\nbreak\r\nand\rcr", "3"),
            ("4", "back\\\\", None), ("5", "  spaced  ", "1"), ("6", "ótimo 👍", "NA")]


def write(path, text, opener=open):
    with opener(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_rows(path, schema_text, rows):
    import csv

    names = [part.strip().split(" ")[0] for part in schema_text.split(",")]
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
        out.writerow(names)
        for row in rows:
            out.writerow(["" if v is None else v for v in row])


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def test_command_line_refresh_then_question(spark, scratch, capsys):
    from lakemart import cli
    from lakemart.plans import mart, refresh
    from tests import golden

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, schema, rows_ in [("shoppers", golden.CUSTOMERS_SCHEMA, golden.CUSTOMERS),
                                ("shop_orders", golden.ORDERS_SCHEMA, golden.ORDERS),
                                ("order_lines", golden.ITEMS_SCHEMA, golden.ITEMS),
                                ("order_payments", golden.PAYMENTS_SCHEMA, golden.PAYMENTS),
                                ("catalog_products", golden.PRODUCTS_SCHEMA, golden.PRODUCTS)]:
        _write_rows(os.path.join(folder, f"{name}.csv"), schema, rows_)
    warehouse = os.path.join(scratch, "wh")
    assert cli.main(["refresh", "--landing", folder, "--warehouse", warehouse, "--as-of", golden.AS_OF], spark) == 0
    stored = TableStore(spark, warehouse).read("dw_gold", refresh.MART_TABLE)
    got = [tuple(r) for r in stored.select(*mart.MART_COLUMNS).collect()]
    assert sorted(got, key=_sort_key) == sorted(golden.EXPECTED_MART, key=_sort_key)
    capsys.readouterr()
    assert cli.main(["top-spenders", "--warehouse", warehouse, "--state", "SP", "-n", "2"], spark) == 0
    printed = capsys.readouterr().out
    assert "u8" in printed and "u2" in printed and "u1" not in printed
    assert cli.main(["sql", "SELECT id, 'a, b' AS t FROM range(150)", "--warehouse", warehouse], spark) == 0
    assert capsys.readouterr().out.splitlines()[::150] == ["id,t", '149,"a, b"']
    assert cli.main(["sql", """SELECT customer_unique_id, total_gasto, categoria_mais_comprada
                               FROM dw_gold.dm_vendas_clientes WHERE estado_cliente = 'SP'
                               ORDER BY total_gasto DESC NULLS FIRST, categoria_mais_comprada LIMIT 10""",
                     "--warehouse", warehouse, "--output", f"{scratch}/answer"], spark) == 0
    answer = spark.read.parquet(f"{scratch}/answer").collect()
    assert sorted(map(tuple, answer), key=_sort_key) == sorted(golden.EXPECTED_TOP_SPENDERS, key=_sort_key)
    with pytest.raises(Exception, match="no silver recipe"):
        cli.main(["silver-table", "--warehouse", warehouse, "--table", "unknown"], spark)
    # Rebuilding one silver table and then the mart gives the same mart.
    assert cli.main(["silver-table", "--warehouse", warehouse, "--table", "shop_orders"], spark) == 0
    assert cli.main(["gold", "--warehouse", warehouse, "--as-of", golden.AS_OF], spark) == 0
    again = TableStore(spark, warehouse).read("dw_gold", refresh.MART_TABLE).select(*mart.MART_COLUMNS)
    assert sorted((tuple(r) for r in again.collect()), key=_sort_key) == sorted(golden.EXPECTED_MART, key=_sort_key)
