"""Token vocabulary for a CTC acoustic model."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row

# The vocabulary is serialized with every task and embedded in query plans, so it must be small.
MAX_TOKENS = 50_000


def collect_tokens(model_tokens: DataFrame) -> list[Row]:
    """Collect a token table in ``token_index`` order, validating its size and that its indices are contiguous."""
    rows = sorted(model_tokens.take(MAX_TOKENS + 1), key=lambda row: row.token_index)
    if len(rows) > MAX_TOKENS:
        raise ValueError(f"a vocabulary may have at most {MAX_TOKENS} tokens")
    if [row.token_index for row in rows] != list(range(len(rows))):
        raise ValueError("token_index must count from 0 without gaps")
    return rows


@dataclass(frozen=True)
class Vocabulary:
    """A model's tokens, ordered by logit index."""

    tokens: tuple[str, ...]
    blank_token: str = "[PAD]"
    separator_token: str = "|"

    def __post_init__(self):
        for token in (self.blank_token, self.separator_token):
            if token not in self.tokens:
                raise ValueError(f"the vocabulary lacks the token {token}")
        if any(" " in token for token in self.tokens if token != self.separator_token):
            raise ValueError("only the word separator may hold a space")

    @classmethod
    def from_table(cls, model_tokens: DataFrame) -> "Vocabulary":
        return cls(tuple(row.token for row in collect_tokens(model_tokens)))

    @cached_property
    def blank(self) -> int:
        return self.tokens.index(self.blank_token)

    @cached_property
    def separator(self) -> int:
        return self.tokens.index(self.separator_token)

    @cached_property
    def symbols(self) -> list[str]:
        """The transcript text of each token, with the word separator mapped to a space."""
        return [
            " " if token == self.separator_token else token for token in self.tokens
        ]
