"""Training presets for the match outcome networks."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

from touchline.functions.match_terms import SIDE_FLAGS
from touchline.plans.features.history import FORM_FEATURES, TOTAL_FEATURES
from touchline.plans.features.table import FEATURES_SCHEMA


@dataclass(frozen=True)
class Preset:
    """Input columns, row filters and hyperparameters for training on the processed table.

    ``model`` is the name under which the trained network is saved. Its inputs are the numeric
    ``features``, home and away flags if ``side`` is set, and the one-hot encoded ``categories``.
    ``leagues`` and ``seasons`` filter the examples; ``None`` keeps all. A network that does no
    better than the majority-class baseline is reinitialized, up to ``redraws`` times.
    """

    name: str
    model: str
    features: tuple[str, ...]
    batch_size: int
    rate: float
    epochs: int = 30
    hidden_units: tuple[int, ...] = (3,)
    categories: tuple[str, ...] = ()
    leagues: tuple[str, ...] | None = None
    seasons: tuple[int, ...] | None = None
    side: bool = True
    redraws: int = 3

    def __post_init__(self):
        if self.batch_size < 1 or self.epochs < 1 or self.rate <= 0:
            raise ValueError(
                f"preset {self.name!r} needs a positive batch size, rate and epochs"
            )
        if self.side and "h_a" in self.categories:
            raise ValueError(
                f"preset {self.name!r} has h_a as a category, so side must be false"
            )
        if not self.inputs and not self.categories:
            raise ValueError(f"preset {self.name!r} has no input")

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature names, followed by the side flags if ``side`` is set."""
        return (*self.features, *(SIDE_FLAGS if self.side else ()))

    @property
    def indexes(self) -> tuple[str, ...]:
        """The names of the one-hot index columns, one per categorical column."""
        return tuple(f"{name}_index" for name in self.categories)


def _with_opponent_features(features: dict[str, str]) -> tuple[str, ...]:
    return (*features, *(f"{name}_adv" for name in features))


RECENT_FORM = Preset(
    "recent_form",
    "form_net",
    _with_opponent_features(FORM_FEATURES),
    batch_size=200,
    rate=0.5,
)
SEASON_TOTALS = Preset(
    "season_totals",
    "totals_net",
    _with_opponent_features(TOTAL_FEATURES),
    batch_size=100,
    rate=0.2,
    redraws=0,
)
PRESETS = {preset.name: preset for preset in (RECENT_FORM, SEASON_TOTALS)}


def load_preset(name_or_path: str) -> Preset:
    """Return a built-in preset by name, or load one from a TOML file of ``Preset`` fields."""
    if name_or_path in PRESETS:
        return PRESETS[name_or_path]
    fields = tomllib.loads(Path(name_or_path).read_text(encoding="utf-8"))
    preset = Preset(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
    )
    if unknown := [
        name
        for name in (*preset.features, *preset.categories)
        if name not in FEATURES_SCHEMA
    ]:
        raise ValueError(f"not in the processed table: {', '.join(unknown)}")
    return preset
