SELECT series_id, code, concept, economy_id, grain_class FROM catalog
