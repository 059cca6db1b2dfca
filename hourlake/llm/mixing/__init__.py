"""Mix sources to target weights, in shards of fixed-length blocks."""

from hourlake.llm.mixing.blocks import Mix, mix_sources
from hourlake.llm.mixing.targets import cycling_weights

__all__ = ["Mix", "cycling_weights", "mix_sources"]
