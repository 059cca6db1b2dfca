"""Binary shards of token ids, packed into fixed-length sequences with little padding."""

from hourlake.llm.token_shards.shards import read_token_shards, write_token_shards
from hourlake.llm.token_shards.vocabulary import Vocabulary

__all__ = ["Vocabulary", "read_token_shards", "write_token_shards"]
