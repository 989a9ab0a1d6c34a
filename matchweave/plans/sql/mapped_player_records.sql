select r.*, canonical_id as player_canonical_id
from player_records r join (from id_mappings where entity_type = 'player') using (source, source_id)
