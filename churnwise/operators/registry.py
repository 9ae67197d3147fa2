"""Named versions of trained models, and which of them is in use.

A registry is a folder. ``versions/<name>.json`` tells where a version's model lies
and what is known of it; ``releases/<number>.json`` names the version that scoring
loads, the highest number counting. Nothing is overwritten: earlier versions stay
loadable, and releasing one of them again is one more entry.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel

from churnwise.operators import models as MO
from churnwise.operators.features import Layout


def record_version(registry: str, name: str, path: str, **facts) -> None:
    """Enter the model stored at ``path`` as version ``name``."""
    if MO.path_exists(_version(registry, name)):
        raise ValueError(f"there is a version {name} already")
    MO.write_text(_version(registry, name), json.dumps({"path": path, **facts}))


def store_version(registry: str, name: str, model: PipelineModel, layout: Layout, **facts) -> None:
    """Store a model with its feature layout in the registry, as version ``name``."""
    MO.save_model(model, layout, f"{registry}/models/{name}")
    record_version(registry, name, f"{registry}/models/{name}", **facts)


def has_version(registry: str, name: str) -> bool:
    return MO.path_exists(_version(registry, name))


def version_facts(registry: str, name: str) -> dict:
    """What was recorded of a version, its model's ``path`` included."""
    return json.loads(MO.read_text(_version(registry, name)))


def load_version(registry: str, name: str) -> tuple[PipelineModel, Layout]:
    """The model of a version and its feature layout."""
    return MO.load_model(version_facts(registry, name)["path"])


def release(registry: str, name: str) -> None:
    """Make scoring use version ``name`` from its next start on."""
    if not has_version(registry, name):
        raise ValueError(f"there is no version {name}")
    if released(registry) != name:
        MO.write_text(f"{registry}/releases/{len(_releases(registry)) + 1:06d}.json", json.dumps({"version": name}))


def released(registry: str) -> str | None:
    """The version in use, if any has been released."""
    found = _releases(registry)
    return json.loads(MO.read_text(f"{registry}/releases/{max(found)}"))["version"] if found else None


def _version(registry: str, name: str) -> str:
    return f"{registry}/versions/{name}.json"


def _releases(registry: str) -> list[str]:
    return [name for name in MO.folder_names(f"{registry}/releases") if name.endswith(".json")]
