"""Pipeline parameters, held in one frozen object with the defaults of the daily job."""

from __future__ import annotations

from dataclasses import dataclass, field

# Position weights of the composite score, in the order
# rating, normalised goals, normalised assists, normalised saves,
# shot accuracy, pass accuracy, duel win rate, dribble success.
POSITION_WEIGHTS: dict[str, tuple[float, ...]] = {
    "attacker": (0.20, 0.35, 0.10, 0.0, 0.15, 0.05, 0.05, 0.10),
    "midfielder": (0.20, 0.15, 0.25, 0.0, 0.05, 0.20, 0.10, 0.05),
    "defender": (0.25, 0.0, 0.05, 0.0, 0.0, 0.30, 0.40, 0.0),
    "goalkeeper": (0.40, 0.0, 0.0, 0.35, 0.0, 0.15, 0.10, 0.0),
}

# Score inputs matching the weight order above.
SCORE_INPUTS: tuple[str, ...] = (
    "rating",
    "norm_goals",
    "norm_assists",
    "norm_saves",
    "shot_accuracy_percent",
    "pass_accuracy_percent",
    "duel_win_rate",
    "dribble_success_rate",
)


@dataclass(frozen=True)
class PipelineConfig:
    """Every knob of the Bronze -> Silver -> Gold chain."""

    league_name: str = "Serie A"
    league_country: str = "Italy"
    season: int = 2024
    target_league_id: int = 135
    target_nationality: str = "colombia"
    min_minutes: int = 900
    position_weights: dict[str, tuple[float, ...]] = field(default_factory=lambda: dict(POSITION_WEIGHTS))
    env: str = "dev"
