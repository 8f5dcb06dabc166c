"""Helpers for building small synthetic test corpora."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

VOCABULARIES = {
    "en": """the and with that this weather through would little people thought something which
        their house water where right brought between never always you are a good hello book""",
    "de": """der die und nicht über können zwischen schnell möchte vielleicht deutsch straße
        gestern wirklich zusammen natürlich eigentlich schwierig mädchen""",
    "fr": """le la les être très déjà beaucoup toujours aujourd'hui quelque français château
        peut-être voilà après heureux maintenant pourquoi""",
}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate text from ``num_words`` random words in the given language."""
    return " ".join(rng.choices(VOCABULARIES[language].split(), k=num_words))


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def find_connected_components(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: frozenset([node]) for node in node_ids}
    for src, dst in edges:
        if src not in components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
