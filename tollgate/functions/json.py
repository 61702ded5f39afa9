"""JSON helpers over Spark's VARIANT type.

Change messages and handler payloads are loosely typed: an id may arrive as
a number or as a string, a flag as ``0`` or ``"0"``. Parsing into VARIANT
keeps the JSON type of every value, so these helpers can tell them apart
while staying inside Spark's expression engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
END_MARKER = "end of the parsed text"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A JSON number that is a value, after anything that is no number and whole strings.
NUMBER_VALUE = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*:)")


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; null when the text is not one valid JSON value.

    Spark's parser stops after the first value. Here the text is followed by a
    marker in a list, so that anything between the value and its end is an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    ends = F.try_variant_get(listed, "$[1]", "string") == END_MARKER
    return F.when(ends, F.try_variant_get(listed, "$[0]", "variant"))


def numbers_as_text(text: Column | str) -> Column:
    """JSON text with every number turned into a string, as parsing would drop trailing zeros."""
    return F.regexp_replace(text, NUMBER_VALUE, '$1"$2"')


def member(v: Column, name: str) -> Column:
    """The named member of a JSON object as a VARIANT; null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def vtype(v: Column) -> Column:
    """JSON type name of a VARIANT: OBJECT<..>, ARRAY<..>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))



def is_json_null(v: Column) -> Column:
    """True when the member is absent or JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_array(v: Column) -> Column:
    """A JSON list as ARRAY<VARIANT>; null for anything else."""
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def as_object_map(v: Column) -> Column:
    """A JSON object as MAP<STRING, VARIANT>; null for anything else."""
    return F.when(is_object(v), F.try_variant_get(v, "$", "map<string,variant>"))


def text_or_number(v: Column, t: Column | None = None) -> Column:
    """A JSON string unchanged, or the JSON text of a number; else null."""
    t = vtype(v) if t is None else t
    return (F.when(t == "STRING", as_string(v))
            .when(_numeric_type(t), F.to_json(v)))


def integer(v: Column, t: Column | None = None) -> Column:
    """BIGINT from a JSON integer or a string of decimal digits with a sign; else null."""
    t = vtype(v) if t is None else t
    s = as_string(v)
    return (F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
            .when((t == "STRING") & s.rlike(INTEGER_TEXT), s.try_cast("bigint")))


def _numeric_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def truthy(v: Column, t: Column | None = None) -> Column:
    """Python truthiness: not null, not '', not numeric 0, not false, not {} and not []."""
    t = vtype(v) if t is None else t
    empty_array = t.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0)
    return F.coalesce(
        v.isNotNull() & (t != "VOID")
        & ~((t == "STRING") & (as_string(v) == F.lit("")))
        & ~(_numeric_type(t) & (as_double(v) == F.lit(0.0)))
        & ~((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        & (t != "OBJECT<>") & ~empty_array,
        F.lit(False))


def scalar_text(v: Column, t: Column | None = None) -> Column:
    """Strings unchanged, anything else as its JSON text (integers in decimal)."""
    t = vtype(v) if t is None else t
    return F.when(t == "STRING", as_string(v)).otherwise(F.to_json(v))


def first_truthy_text(obj: Column, names: list[str]) -> Column:
    """Text of the first truthy member among ``names``, like ``a or b or c``."""
    return F.coalesce(*[F.when(truthy(member(obj, n)), scalar_text(member(obj, n))) for n in names])


class Fields:
    """Members of a JSON object extracted once into columns, with their JSON types.

    ``Fields.add(df, obj, names)`` adds a VARIANT column and a type-name
    column per member, each computed once in its own projection; the
    helpers then test types and values on plain column references, which
    keeps expression trees (and analysis and code generation) small.
    """

    def __init__(self, prefix: str, names: list[str]):
        self.prefix = prefix
        self.names = names

    @classmethod
    def add(cls, df: DataFrame, obj: Column, names: list[str], prefix: str) -> tuple[DataFrame, "Fields"]:
        f = cls(prefix, names)
        df = df.select("*", *[member(obj, n).alias(f.v_name(n)) for n in names])
        df = df.select("*", *[vtype(F.col(f.v_name(n))).alias(f.t_name(n)) for n in names])
        return df, f

    def v_name(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def t_name(self, name: str) -> str:
        return f"{self.prefix}{name}__type"

    def v(self, name: str) -> Column:
        return F.col(self.v_name(name))

    def t(self, name: str) -> Column:
        return F.col(self.t_name(name))

    def columns(self) -> list[str]:
        return [c for n in self.names for c in (self.v_name(n), self.t_name(n))]

    def truthy(self, name: str) -> Column:
        return truthy(self.v(name), self.t(name))

    def text(self, name: str) -> Column:
        return scalar_text(self.v(name), self.t(name))

    def first_truthy_text(self, names: list[str]) -> Column:
        return F.coalesce(*[F.when(self.truthy(n), self.text(n)) for n in names])

    def integer(self, name: str) -> Column:
        return integer(self.v(name), self.t(name))

    def text_or_number(self, name: str) -> Column:
        return text_or_number(self.v(name), self.t(name))
