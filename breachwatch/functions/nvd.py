"""Reading severity-lookup response bodies with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachwatch.functions.columns import col_

_CVSS_DATA = T.StructType([
    T.StructField("baseScore", T.DoubleType()),
    T.StructField("baseSeverity", T.StringType()),
    T.StructField("attackVector", T.StringType()),
    T.StructField("accessVector", T.StringType()),
])
_METRIC = T.ArrayType(T.StructType([
    T.StructField("baseSeverity", T.StringType()),
    T.StructField("cvssData", _CVSS_DATA),
]))

#: The parts of a lookup response the enrichment reads.
NVD_RESPONSE_SCHEMA = T.StructType([
    T.StructField("vulnerabilities", T.ArrayType(T.StructType([
        T.StructField("cve", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("published", T.StringType()),
            T.StructField("lastModified", T.StringType()),
            T.StructField("metrics", T.StructType([
                T.StructField("cvssMetricV31", _METRIC),
                T.StructField("cvssMetricV30", _METRIC),
                T.StructField("cvssMetricV2", _METRIC),
            ])),
            T.StructField("weaknesses", T.ArrayType(T.StructType([
                T.StructField("description", T.ArrayType(T.StructType([
                    T.StructField("value", T.StringType()),
                ]))),
            ]))),
        ])),
    ]))),
])


def object_member_count(body: Column | str) -> Column:
    """Number of members of the outermost JSON object; NULL when not an object or not JSON."""
    return F.size(F.json_object_keys(col_(body)))


def is_json(body: Column | str) -> Column:
    """True when the text is exactly one JSON document of any kind.

    The text is read as the only element of an array and as the value of an
    object's only field: what closes one of the two early does not close the
    other.  Single quotes and numbers such as ``NaN`` are not JSON.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), col_(body), F.lit("]")), "array<string>", strict)
    fields = F.from_json(F.concat(F.lit('{"v":'), col_(body), F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(element) == 1) & (F.size(fields) == 1), F.lit(False))


def parse_response(body: Column | str) -> Column:
    """The response as a struct of the fields in ``NVD_RESPONSE_SCHEMA``."""
    return F.from_json(col_(body), NVD_RESPONSE_SCHEMA)


def _first(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.get(arr, 0))


def scored_by_v2(metrics: Column) -> Column:
    """Whether :func:`select_cvss` takes the v2 entry: there is one, and the v3 choice has no score."""
    v3 = F.coalesce(_first(metrics["cvssMetricV31"]), _first(metrics["cvssMetricV30"]))
    return v3["cvssData"]["baseScore"].isNull() & _first(metrics["cvssMetricV2"]).isNotNull()


def select_cvss(metrics: Column) -> tuple[Column, Column, Column]:
    """One CVSS (score, severity, vector) from a ``metrics`` struct.

    Element 0 of the first non-empty array among v3.1 and v3.0 is taken, even
    when it has no score.  When the score is still missing and a v2 entry
    exists, that entry replaces all three values: its own severity unless NULL
    or empty, else the one inside ``cvssData``, and its access vector.  A score
    of 0.0 counts as a score.
    """
    v3 = F.coalesce(_first(metrics["cvssMetricV31"]), _first(metrics["cvssMetricV30"]))
    v2 = _first(metrics["cvssMetricV2"])
    use_v2 = scored_by_v2(metrics)
    v2_severity = F.coalesce(F.nullif(v2["baseSeverity"], F.lit("")), v2["cvssData"]["baseSeverity"])
    score = F.when(use_v2, v2["cvssData"]["baseScore"]).otherwise(v3["cvssData"]["baseScore"])
    severity = F.when(use_v2, v2_severity).otherwise(v3["cvssData"]["baseSeverity"])
    vector = F.when(use_v2, v2["cvssData"]["accessVector"]).otherwise(v3["cvssData"]["attackVector"])
    return score, severity, vector


def primary_cwe(weaknesses: Column) -> Column:
    """``weaknesses[0].description[0].value``; NULL when either array is missing or empty."""
    return F.get(F.get(weaknesses, 0)["description"], 0)["value"]
