-- Every distinct (kind, feed type) with its category or product type.
SELECT kind, raw_value,
  CASE WHEN kind = 'card' THEN CASE raw_value WHEN 'Leader' THEN 'LEADER' WHEN 'Character' THEN 'CHARACTER'
                                    WHEN 'Event' THEN 'EVENT' WHEN 'Stage' THEN 'STAGE' END
       ELSE coalesce(CASE raw_value WHEN 'booster_box' THEN 'BOOSTER_BOX' WHEN 'booster_pack' THEN 'BOOSTER_PACK'
         WHEN 'starter_deck' THEN 'STARTER_DECK' WHEN 'structure_deck' THEN 'STARTER_DECK' WHEN 'theme_deck' THEN 'STARTER_DECK'
         WHEN 'collection_box' THEN 'CARD_COLLECTION_SET' WHEN 'tin' THEN 'CARD_COLLECTION_SET'
         WHEN 'bundle' THEN 'GIFT_COLLECTION' WHEN 'elite_trainer_box' THEN 'GIFT_COLLECTION'
         WHEN 'blister' THEN 'PROMO_PACK' WHEN 'prerelease_kit' THEN 'PROMO_PACK' END, 'OTHER') END AS mapped
FROM (SELECT DISTINCT kind, CASE WHEN kind = 'card' THEN item.attributes.CardType ELSE item.sealed_type END AS raw_value
      FROM (SELECT kind, unnest(data) AS item FROM catalog_page))
