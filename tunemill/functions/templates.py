"""Chat templates that render an array of messages as model input text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    concat_ws,
    lit,
    transform,
    when,
)

from tunemill.defaults import END_OF_TEXT


@dataclass(frozen=True)
class ChatTemplate:
    """The message prefix and suffix for each role, and the generation prompt (``cue``)."""

    roles: Mapping[str, tuple[str, str]]
    cue: str = ""

    @classmethod
    def from_dict(cls, config: Mapping) -> ChatTemplate:
        return cls(
            {role: tuple(markup) for role, markup in config["roles"].items()},
            config.get("cue", ""),
        )


def fallback_template(eos_token: str = END_OF_TEXT) -> ChatTemplate:
    """Build the template for models without one. It has no generation prompt and ends replies with ``eos_token``."""
    return ChatTemplate(
        {
            "system": ("System: ", "\n"),
            "user": ("User: ", "\n"),
            "assistant": ("Assistant: ", f" {eos_token}"),
        }
    )


FALLBACK_TEMPLATE = fallback_template()

# A template that marks the start and end of every turn.
TURN_TEMPLATE = ChatTemplate(
    {
        role: (f"<|turn|>{role}\n", "<|end|>\n")
        for role in ("system", "user", "assistant", "tool")
    },
    cue="<|turn|>assistant\n",
)


def render_chat(
    messages: Column | str,
    template: ChatTemplate | None = None,
    add_generation_prompt: bool = False,
) -> Column:
    """Render a chat as a non-null string, skipping null messages and roles the template does not define."""
    template = template or FALLBACK_TEMPLATE

    def render_message(msg: Column) -> Column:
        role, content = msg["role"], msg["content"]
        return coalesce(
            *(
                when(role == name, concat_ws("", lit(prefix), content, lit(suffix)))
                for name, (prefix, suffix) in template.roles.items()
            )
        )

    generation_prompt = template.cue if add_generation_prompt else ""
    return concat_ws("", transform(messages, render_message), lit(generation_prompt))


def renders_empty(messages: Column, template: ChatTemplate | None = None) -> Column:
    """Check whether a chat renders as an empty string. Reads only roles, not content, if every role has markup."""
    template = template or FALLBACK_TEMPLATE
    if not all(prefix or suffix for prefix, suffix in template.roles.values()):
        return render_chat(messages, template) == ""
    return ~arrays_overlap(messages["role"], lit(list(template.roles))).eqNullSafe(True)
