-- uses: reviews_parsed
-- Mentions flagged by whether both labels lie in the taxonomy.
SELECT review_id, aspect, polarity,
       coalesce(aspect IN ('النظافة', 'الجودة', 'الموظفين', 'خدمة العملاء', 'الزحام', 'السعر', 'الموقع',
                           'الصيانة', 'المرافق', 'التنوع', 'ساعات العمل')
                AND polarity IN ('إيجابي', 'سلبي', 'محايد'), false) AS in_taxonomy
FROM reviews_parsed
