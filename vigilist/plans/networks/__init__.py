"""Network analysis of entities, names, official lists, messages and payment parties."""
