"""Default settings for the SFT, DPO and GRPO training stages."""

# System prompts for math problems and for the probe questions of a preference run.
MATH_SYSTEM_PROMPT = (
    "You are a helpful assistant that solves problems step-by-step. "
    "Always include the final numeric answer inside \\boxed{}."
)
PROBE_SYSTEM_PROMPTS = {"sft": None, "dpo": "You're a helpful assistant."}

# Maximum number of tokens to generate per prompt, by stage.
MAX_NEW_TOKENS = {"sft": 150, "dpo": 200, "grpo": 300}

# Batches per optimizer step, and optimizer steps per logged point of a training curve.
GRADIENT_ACCUMULATION_STEPS = 8
LOGGING_STEPS = 2

# DPO: regularization strength toward the reference model, and the assistant's name before and after training.
DPO_BETA = 0.2
OLD_NAME = "Nova"
NEW_NAME = "Deep Nova"

# GRPO: completions per prompt, KL penalty weight, half-width of the clipping range,
# and the epsilon that prevents division by zero when normalizing advantages.
GROUP_SIZE = 4
KL_WEIGHT = 0.04
CLIP_RANGE = 0.2
ADVANTAGE_EPSILON = 1e-4

# Previews: number of rows shown, and truncation widths in characters for messages and evaluated responses.
PREVIEW_ROWS = 3
PREVIEW_WIDTH = 80
RESPONSE_PREVIEW_WIDTH = 120

PHASES = ("before", "after")
END_OF_TEXT = "<|endoftext|>"
