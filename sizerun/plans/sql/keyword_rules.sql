-- The keywords of each category and style and the shades of each colour family, in rule order.
SELECT *
FROM (VALUES
  ('category', 1, 'Bras', 'bra|push-up|plunge|demi|balconette|multi-way|bralette'),
  ('category', 2, 'Tops', 'bandeau|bralette'),
  ('category', 3, 'Panties', 'hipster|cheeky|cheekster|boyshort|thong|hiphugger|boybrief|v-string|shortie|brief|panty|hipkini|cheekini|tanga|high cut briefs'),
  ('category', 4, 'Bikinis', 'bikini|vikini|v kini'),
  ('category', 5, 'Sleepwear and Lingerie', 'slip|chemise|babydoll|teddy|romper|camisole|bodysuit|bustier|garter belt'),
  ('category', 6, 'Tops Sport', 'legging|short|shorts|jogger|tank|top|hoodie|tee|shirt|camisole|crop|sports bra'),
  ('subcategory', 1, 'Seamless', 'seamless'),
  ('subcategory', 2, 'Lace', 'lace'),
  ('subcategory', 3, 'Mesh', 'mesh'),
  ('subcategory', 4, 'Crochet', 'crochet'),
  ('subcategory', 5, 'Embroidered', 'embroidered|embroidery'),
  ('subcategory', 6, 'Ruched', 'ruched'),
  ('subcategory', 7, 'High-Waist', 'high-waist|high waist'),
  ('subcategory', 8, 'Low-Rise', 'low-rise|low rise'),
  ('subcategory', 9, 'Mid-Rise', 'mid-rise|mid rise'),
  ('subcategory', 10, 'Adjustable', 'adjustable'),
  ('subcategory', 11, 'Push-Up', 'push-up|push up'),
  ('subcategory', 12, 'Padded', 'padded'),
  ('subcategory', 13, 'Unlined', 'unlined'),
  ('subcategory', 14, 'Wireless', 'wireless'),
  ('subcategory', 15, 'Nylon', 'nylon'),
  ('subcategory', 16, 'Spandex', 'spandex'),
  ('subcategory', 17, 'Cotton', 'cotton'),
  ('subcategory', 18, 'Satin', 'satin'),
  ('subcategory', 19, 'Polyamide', 'polyamide'),
  ('subcategory', 20, 'Elastane', 'elastane'),
  ('color', 1, 'red', 'red|ruby|crimson|candy apple'),
  ('color', 2, 'blue', 'blue|navy|cerulean|indigo|aqua|cobalt'),
  ('color', 3, 'green', 'green|teal|jade|mint|basil|olive'),
  ('color', 4, 'yellow', 'yellow|gold|lemon|chartreuse'),
  ('color', 5, 'pink', 'pink|fuchsia|mauve|rose|bubblegum'),
  ('color', 6, 'purple', 'purple|violet|lavender|plum|amethyst'),
  ('color', 7, 'orange', 'orange|peach|coral|apricot|cinnamon'),
  ('color', 8, 'brown', 'brown|taupe|chocolate|bronze|cappuccino'),
  ('color', 9, 'black', 'black|charcoal|ebony'),
  ('color', 10, 'white', 'white|ivory|cream'),
  ('color', 11, 'grey', 'grey|silver|smokey|slate'),
  ('color', 12, 'multi', 'multi')
) AS rules (rule_set, place, rule_label, words)
