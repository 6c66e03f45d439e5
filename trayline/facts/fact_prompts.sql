-- Prompts with their lists as text.
SELECT locationid, transactionheaderid, recommendationid, prompttime,
    coalesce(list_aggregate([entry.itemId FOR entry IN offered], 'string_agg'), '') AS offered_items,
    coalesce(list_aggregate([entry.itemId FOR entry IN selected], 'string_agg'), '') AS selected_items,
    isconverted, syscosmosts
FROM prompt_lists
