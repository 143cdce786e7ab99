"""Persists fitted models to shared storage so that later jobs can score new documents without refitting.

A model is a dataclass of arrays, scalars, tuples and nested dataclasses. It is serialized as a NumPy archive with one
entry per array or scalar. Nothing is pickled, so loading a file cannot execute code from it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import MISSING, fields, is_dataclass
from typing import TypeVar, get_args, get_origin, get_type_hints

import numpy as np

from tillhouse.llm.files import file_exists, new_file, open_file

Model = TypeVar("Model")


def save_model(model: object, path: str) -> None:
    """Atomically write a model to a new file."""
    if file_exists(str(path)):
        raise FileExistsError(f"{path} exists already")
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **dict(_entries(model, type(model), type(model).__name__))
    )
    with new_file(str(path)) as file:
        file.write(buffer.getvalue())


def load_model(model_type: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``. Raise ``ValueError`` if the file contains a different model type."""
    with open_file(str(path)) as file, np.load(
        io.BytesIO(file.read()), allow_pickle=False
    ) as entries:
        try:
            return _deserialize(entries, model_type, model_type.__name__)
        except KeyError as exc:
            raise ValueError(f"{path} holds no {model_type.__name__}") from exc


def _get_field_types(value_type: type) -> dict[str | int, type]:
    return (
        dict(enumerate(get_args(value_type)))
        if get_origin(value_type) is tuple
        else get_type_hints(value_type)
    )


def _entries(
    value: object, value_type: type, name: str
) -> Iterator[tuple[str, np.ndarray]]:
    if value_type in (np.ndarray, float):
        yield name, np.asarray(value)
        return
    for key, field_type in _get_field_types(value_type).items():
        yield from _entries(
            getattr(value, key) if is_dataclass(value_type) else value[key],
            field_type,
            f"{name}.{key}",
        )


def _deserialize(
    entries: Mapping[str, np.ndarray], value_type: type, name: str
) -> object:
    if value_type in (np.ndarray, float):
        return float(entries[name]) if value_type is float else entries[name]
    # For backward compatibility, fields with a default factory may be missing from older files.
    optional_fields = (
        [
            field.name
            for field in fields(value_type)
            if field.default_factory is not MISSING
        ]
        if is_dataclass(value_type)
        else []
    )
    missing_fields = [
        key
        for key in optional_fields
        if not any(f"{entry}.".startswith(f"{name}.{key}.") for entry in entries)
    ]
    field_values = {
        key: _deserialize(entries, field_type, f"{name}.{key}")
        for key, field_type in _get_field_types(value_type).items()
        if key not in missing_fields
    }
    return (
        value_type(**field_values)
        if is_dataclass(value_type)
        else tuple(field_values.values())
    )
