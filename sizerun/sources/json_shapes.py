"""Column types for JSON whose keys and kinds of value change over time.

A place that has only ever held one kind of value gets that kind's plain type. A place that has held
several gets a struct with a field per kind, such as `struct<long, string>`, of which each row fills
one. So 7, 7.0 and "7" stay apart, and a type can always widen without rewriting what is stored.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from sizerun.sources.json_feed import ParsedValue

# The keys that lead to a value, with None for the elements of an array; and its kind, None if null.
TypedPath = tuple[tuple[str | None, ...], str | None]

_SCALAR_TYPES = ("long", "double", "boolean", "string")

# Parquet has no empty struct, so an object without any known key gets this one null field.
_EMPTY_STRUCT_FIELD = "_empty"


class Shape:
    """The kinds of value seen at one place, and the shapes of what they contained.

    Attributes:
        kinds: Any of long, double, boolean, string, array and struct, in order of appearance.
        children: The shape under each key, and under None that of the elements.
        names: Each key's field name. It is the key with `_` for anything but letters and digits,
            and a number if an earlier or `reserved` name is the same in any case.
    """

    def __init__(self, reserved: Iterable[str] = ()) -> None:
        self.kinds: list[str] = []
        self.children: dict[str | None, Shape] = {}
        self.names: dict[str, str] = {}
        self._taken = {name.casefold() for name in reserved}

    def add(self, path: Sequence[str | None], kind: str | None) -> None:
        """Take note of a place. The names given so far never change."""
        shape = self
        for step in path:
            shape = shape._child(step)
        if kind and kind not in shape.kinds:
            shape.kinds.append(kind)

    @property
    def elements(self) -> "Shape":
        """The shape of the elements of the arrays seen here."""
        return self.children.get(None) or Shape()

    def fields(self) -> list[str]:
        """The name and type of each key's field, as DDL."""
        return [
            f"`{name}` {self.children[key].data_type()}"
            for key, name in self.names.items()
        ]

    def data_type(self) -> str:
        """The type that holds every value seen here; string if all were null."""
        if len(self.kinds) > 1:
            fields = (f"`{kind}` {self.type_of(kind)}" for kind in self.kinds)
            return f"struct<{', '.join(fields)}>"
        return self.type_of(self.kinds[0]) if self.kinds else "string"

    def type_of(self, kind: str) -> str:
        """The type that holds the values of one kind."""
        if kind == "struct":
            return f"struct<{', '.join(self.fields() or [f'{_EMPTY_STRUCT_FIELD} string'])}>"
        return f"array<{self.elements.data_type()}>" if kind == "array" else kind

    def convert(self, value: "ParsedValue | StoredValue") -> Column:
        """A freshly parsed value, or one stored under a narrower shape, in this shape's type."""
        if not self.kinds:
            return F.lit(None).cast("string")
        if len(self.kinds) == 1:
            return self._convert_kind(value, self.kinds[0])
        return F.struct(
            *(self._convert_kind(value, kind).alias(kind) for kind in self.kinds)
        )

    def _convert_kind(self, value: "ParsedValue | StoredValue", kind: str) -> Column:
        def as_struct(member: Callable) -> Column:
            fields = [
                self.children[key].convert(member(key)).alias(name)
                for key, name in self.names.items()
            ]
            return F.struct(
                *(fields or [F.lit(None).cast("string").alias(_EMPTY_STRUCT_FIELD)])
            )

        if kind == "struct":
            return value.map_members(as_struct)
        if kind == "array":
            return value.map_elements(self.elements.convert)
        takes_all_numbers = kind == "double" and "long" not in self.kinds
        return value.number() if takes_all_numbers else value.of_kind(kind)

    def _child(self, step: str | None) -> "Shape":
        if step is not None and step not in self.names:
            plain = re.sub(r"\W", "_", step) or "_"
            choices = chain([plain], (f"{plain}_{number}" for number in count(2)))
            self.names[step] = next(
                name for name in choices if name.casefold() not in self._taken
            )
            self._taken.add(self.names[step].casefold())
        return self.children.setdefault(step, Shape())


@dataclass(frozen=True)
class StoredValue:
    """A column with its shape. It reads alike whether a key is absent, of one kind or mixed."""

    column: Column
    shape: Shape

    @classmethod
    def under(
        cls, key: str, parent: Shape, field: Callable[[str], Column]
    ) -> "StoredValue":
        """The value of a key of `parent`, whose columns `field` gives by name."""
        if key not in parent.names:
            return cls(F.lit(None), Shape())
        return cls(field(parent.names[key]), parent.children[key])

    def of_kind(self, kind: str) -> Column:
        """The value where it is of this kind, and null elsewhere."""
        if kind not in self.shape.kinds:
            return F.lit(None).cast(self.shape.type_of(kind))
        return self.column[kind] if len(self.shape.kinds) > 1 else self.column

    def number(self) -> Column:
        """The value as a double where it is a number, whole or not."""
        return F.coalesce(self.of_kind("double"), self.of_kind("long").cast("double"))

    def member(self, key: str) -> "StoredValue":
        """What an object holds under a key."""
        return self.under(key, self.shape, self.of_kind("struct").getField)

    def map_members(self, function: Callable[[Callable], Column]) -> Column:
        """What `function` makes of an object, given `member`; null for any other value."""
        return F.when(self.of_kind("struct").isNotNull(), function(self.member))

    def map_elements(self, function: Callable[["StoredValue"], Column]) -> Column:
        """An array with `function` applied to each element; null for any other value."""
        shape = self.shape.elements
        return F.transform(
            self.of_kind("array"), lambda item: function(StoredValue(item, shape))
        )


def collect_observed_paths(records: DataFrame) -> set[TypedPath]:
    """Every place in the `record` maps of `json_feed.text_records`, in one pass per depth.

    Only the distinct places are collected, and they are the schema.
    """
    value = ParsedValue(F.col("text"))
    level = records.select(F.explode("record").alias("step", "text"))
    level = level.select(F.array("step").alias("path"), "text")
    places: set[TypedPath] = set()
    while True:
        found = level.select("path", value.kind()).distinct().collect()
        places.update((tuple(path), kind) for path, kind in found)
        if not any(kind in ("array", "struct") for _, kind in found):
            return places
        level = level.select("path", F.inline(value.contents()).alias("step", "text"))
        level = level.select(F.concat("path", F.array("step")).alias("path"), "text")


def iter_declared_paths(
    data_type: DataType, path: tuple[str | None, ...] = ()
) -> Iterator[TypedPath]:
    """The places of a type made of bigint, double, boolean, string, arrays and structs."""
    kind = data_type.typeName()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_declared_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from iter_declared_paths(data_type.elementType, (*path, None))
    elif kind not in _SCALAR_TYPES:
        raise ValueError(
            f"JSON has no {data_type.simpleString()}; use one of {_SCALAR_TYPES}"
        )
    if path:
        yield path, kind
