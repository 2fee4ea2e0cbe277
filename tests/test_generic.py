"""Generic count and sum, subscriber activity and station exports on small made-up inputs."""

import json

import pytest

from cellscope.functions import TAB
from cellscope.operators import stations as st
from conftest import dict_df


def test_station_exports(spark):
    wide = ["\t".join(["BS1", "n", "47001", "1", "v", "b", "c", "34.2", "108.9"] + ["t"] * 14),
            "\t".join(["BS2", "n", "47001", "2", "v", "b", "c", "34.2", "108.9"] + ["t"] * 13 + [""])]
    assert [tuple(r) for r in st.station_coordinates(dict_df(spark, wide)).collect()] == [("108.9", "34.2")]
    lst = ["1\tname <1> & \"q\"\t47001\t1\tmacro\t108.9°\t34.2\t1\tnote & more",
           "2\tx\t47001\t2\tmacro\t108.9\t\t1\tr", "3\tshort\t1"]
    out = [r.json for r in st.station_geo_json(dict_df(spark, lst)).collect()]
    assert out == ['{"name":"47001-1","geoCoord":["108.9°","34.2"]}',
                   '{"name":"47001-2","geoCoord":["108.9",""]}']
    assert json.loads(out[0])["geoCoord"] == ["108.9°", "34.2"]
    legacy = [r.line for r in st.station_geo_json_legacy(dict_df(spark, lst)).collect()]
    assert legacy == [o + "," for o in out]


def test_tab_constant():
    assert TAB == "\t"
