"""Built-in tagged questions of each kind. Training always includes them, so a reader works without reviewed data."""

# Keyed by question kind: the measure, optionally followed by a ranking side or "chart".
NUMERIC_EXAMPLES = {
    "rate": (
        "@ quote now",
        "what is the @ rate",
        "@ rate today",
        "latest rate",
        "what is one dollar worth in @",
    ),
    "rate chart": (
        "chart @ /",
        "plot @ and @",
        "show how @ evolved /",
        "graph the rate of @",
    ),
    "cross_rate": (
        "how many @ buy one @",
        "@ per @",
        "price of @ in @",
        "cross rate of @ and @",
    ),
    "cross_rate chart": ("chart @ per @ /", "plot the price of @ in @"),
    "mean_rate": (
        "average @ rate",
        "what was the average rate of @",
        "mean level of @",
    ),
    "move": (
        "how much did @ move",
        "how did @ do",
        "compare @ and @",
        "compare @ @ and @",
        "total change of @",
    ),
    "move highest": (
        "which 0 currencies weakened most",
        "which currency lost most value",
    ),
    "move lowest": (
        "which 0 currencies strengthened most",
        "which currency gained most value",
    ),
    "mean_change": ("average daily change of @", "mean change for @ and @"),
    "mean_change highest": (
        "rank the top 0 by mean change",
        "which currency had the highest average daily change",
    ),
    "mean_change lowest": (
        "rank the bottom 0 by mean change",
        "which currency had the lowest average daily change",
    ),
    "volatility": (
        "@ volatility",
        "what is the @ volatility",
        "how volatile was @",
        "volatility of @ and @",
    ),
    "volatility chart": (
        "chart the volatility of @ /",
        "plot the rolling volatility of @",
    ),
    "volatility highest": (
        "most volatile currency",
        "list the 0 most volatile currencies",
        "top 0 by volatility",
    ),
    "volatility lowest": (
        "least volatile currency",
        "list the 0 least volatile currencies",
        "bottom 0 by volatility",
    ),
    "worst_day": ("which day was the worst for @", "lowest daily change of @"),
    "best_day": ("which day was the best for @", "highest daily change of @"),
    "correlation": (
        "correlation of @ with @",
        "did @ and @ move together",
        "how closely did @ track @",
    ),
}
CONCEPTUAL_EXAMPLES = (
    "what does volatility mean",
    "what is volatility",
    "what is a peg",
    "why did @ weaken",
    "why do currencies move",
    "explain how reserves work",
    "define correlation",
    "what caused it",
    "why",
)


def get_builtin_examples() -> list[tuple[str, str, str | None]]:
    """Return (line, route, kind) rows. Hybrid rows append a conceptual question to each kind's first two examples."""
    rows = [(text, "conceptual", None) for text in CONCEPTUAL_EXAMPLES * 2]
    for i, (kind, texts) in enumerate(NUMERIC_EXAMPLES.items()):
        rows += [(text, "numeric", kind) for text in texts]
        rows.append(
            (
                f"{texts[0]} and {CONCEPTUAL_EXAMPLES[i % len(CONCEPTUAL_EXAMPLES)]}",
                "hybrid",
                kind,
            )
        )
        rows.append((f"{texts[1]} and why", "hybrid", kind))
    return [
        (f" {text} ".replace("@", "@X").replace("/", "by week"), route, kind)
        for text, route, kind in rows
    ]
