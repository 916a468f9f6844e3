"""The price CSV source and sink (the file content is made up for the tests)."""

from __future__ import annotations

import pytest

from tariffscope.sources.csv import read_price_csv, write_price_csv
from tariffscope.sources.lake import current_version


def test_csv_read_and_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/in.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write("marque,modele,prix,devise,type_prix,site_source,url,date_scraping,categorie\r\n")
        f.write(',"TV 55"", 4K",12.5, mad ,RETAIL_TTC,shop.example,https://shop.example/p/1,2024-01-15,Televiseur\r\n')
        f.write('Acme,"multi\nline",08055000,MAD,RETAIL_TTC,shop.example,,2024-01-15, Smartphone \r\n')
    df = read_price_csv(spark, path)
    assert df.columns[0] == "marque"
    rows = df.collect()
    assert len(rows) == 2
    assert rows[0]["marque"] is None and rows[0]["modele"] == 'TV 55", 4K' and rows[0]["devise"] == " mad "
    assert rows[1]["modele"] == "multi\nline" and rows[1]["url"] is None and rows[1]["categorie"] == " Smartphone "
    out = f"{scratch_dir}/out"
    write_price_csv(df, out)
    back = read_price_csv(spark, current_version(spark, out))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_missing_csv_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_price_csv(spark, f"{scratch_dir}/absent.csv")


def test_codes_keep_leading_zeros_as_text(spark, scratch_dir):
    from pyspark.sql import types as T

    path = f"{scratch_dir}/codes.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("marque,modele,prix,devise,type_prix,site_source,url,date_scraping,categorie\n")
        f.write("B,M,1,MAD,RETAIL_TTC,s,u,2024-01-15,08055000\n")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["marque", "modele", "prix", "devise", "type_prix", "site_source", "url", "date_scraping", "categorie"]])
    assert read_price_csv(spark, path, schema).first()["categorie"] == "08055000"
