from panelwise.cli import main

main()
