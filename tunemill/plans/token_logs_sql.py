"""DuckDB reference queries for the ``token_logs`` jobs that return exact results."""

from tunemill.plans.rollout_logs_sql import GROUP_ADVANTAGES

_FIRST_STEP = "step - (step & 1) AS first_step"

_SFT_TOKENS = """
SELECT DISTINCT * FROM token_scores WHERE stage = 'sft' AND segment IN ('prompt', 'reply') AND logp NOTNULL
"""

_GRPO_TOKENS = """
SELECT DISTINCT *, exp(logp - old_logp) AS q, exp(ref_logp - logp) - (ref_logp - logp) - 1 AS kl
FROM token_scores WHERE stage = 'grpo' AND segment = 'reply' AND logp + old_logp + ref_logp IS NOT NULL
"""

CHAT_LOSSES = f"""
SELECT run_id, group_id, example_id, count(*) AS n_tokens, sum(logp) AS sum_logp, -avg(logp) AS loss,
    exp(-avg(logp)) AS perplexity, -avg(logp) FILTER (segment = 'reply') AS reply_loss
FROM ({_SFT_TOKENS}) GROUP BY ALL
"""

TOKEN_LOSS_CURVES = f"""
SELECT *, (sum(n_tokens) OVER (PARTITION BY run_id ORDER BY first_step))::BIGINT AS tokens_so_far
FROM (
    SELECT run_id, {_FIRST_STEP}, count(DISTINCT group_id) AS n_sequences, count(*) AS n_tokens,
        -avg(logp) AS loss, exp(-avg(logp)) AS perplexity
    FROM ({_SFT_TOKENS}) GROUP BY ALL
)
"""

PAIR_LOSSES = """
SELECT *, chosen_reward - rejected_reward AS margin,
    CASE WHEN margin < -40 THEN -margin ELSE ln(1 + exp(-margin)) END AS loss
FROM (
    SELECT run_id, step, group_id,
        coalesce(dpo_beta, 0.2) * sum(logp - ref_logp) FILTER (gen_idx = 0) AS chosen_reward,
        coalesce(dpo_beta, 0.2) * sum(logp - ref_logp) FILTER (gen_idx = 1) AS rejected_reward
    FROM (SELECT DISTINCT * FROM token_scores WHERE stage = 'dpo' AND segment = 'reply')
    LEFT JOIN (SELECT run_id, dpo_beta FROM training_runs) USING (run_id)
    GROUP BY run_id, step, group_id, dpo_beta
) WHERE margin IS NOT NULL
"""

PREFERENCE_CURVES = f"""
SELECT run_id, {_FIRST_STEP}, count(*) AS n_pairs, avg(margin) AS mean_margin, avg(loss) AS mean_loss,
    avg((margin > 0)::INT) AS win_rate
FROM ({PAIR_LOSSES}) GROUP BY ALL
"""

GROUP_LOSSES = f"""
SELECT group_id, count(*) AS n_completions, avg(kl) AS kl, avg(loss) AS loss
FROM (
    SELECT group_id, gen_idx, avg(kl) AS kl,
        avg(0.04 * kl - least(q * scaled_advantage, least(greatest(q, 0.8), 1.2) * scaled_advantage)) AS loss
    FROM ({_GRPO_TOKENS}) JOIN ({GROUP_ADVANTAGES}) USING (group_id, gen_idx) GROUP BY ALL
) GROUP BY ALL
"""

KL_DIVERGENCE_CURVES = f"""
SELECT run_id, {_FIRST_STEP}, count(*) AS n_tokens, avg(kl) AS mean_kl, max(kl) AS max_kl,
    avg((q < 0.8 OR q > 1.2)::INT) AS clip_share
FROM ({_GRPO_TOKENS}) GROUP BY ALL
"""
